"""Retail jobs over a folder of tables: clean, summarize, recommend, page.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding ``txn_lines.parquet`` and friends.  Jobs that must store
their results write under a fresh folder below the session's checkpoint
folder (see :mod:`storeline.session`) and return what they stored, read
back, so the caller gets the stored rows and nothing is computed twice.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeline.operators import recommend as rec
from storeline.operators import daily_sales, retail
from storeline.session import cut_lineage, read_table, run_dir, stored
from storeline.sinks.files import materialize, read_mirrored, write_delimited, write_mirrored
from storeline.sources.text import read_delimited

# ---------------------------------------------------------------- helpers


def txn_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_lines").select("src_file", "byte_offset", "line")


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transactions of the raw lines, not stored."""
    return retail.clean_transactions(txn_lines(spark, root))


def store_cleaned(lines: DataFrame, path: str, mode: str = "errorifexists",
                  observation: Observation | None = None) -> None:
    """Clean the lines in one pass and store accepted and rejected rows.

    The output is one table partitioned by ``outcome``: ``outcome=accepted``
    holds the cleaned transactions, ``outcome=rejected`` the rejected lines
    with file, offset and reason.  One scan and one write serve both.  When an
    ``observation`` is given, input and outcome counters are gathered in the
    same pass.
    """
    parsed = retail.parse_transaction_lines(lines)
    ok = F.col("reject_reason").isNull()
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
            F.count_if(ok).alias("accepted"),
            F.count_if(~ok).alias("rejected"),
        )
    out = parsed.select(
        *[F.when(ok, F.col(c)).alias(c) if c not in ("src_file", "byte_offset") else c for c in retail.CLEAN_COLUMNS],
        F.when(ok, F.col("date_text")).alias("date_text"),
        F.when(~ok, F.col("line")).alias("line"),
        "reject_reason",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    materialize(out, path, mode=mode, partition_by=["outcome"], folders=2)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("outcome") == "accepted").select(*retail.CLEAN_COLUMNS)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("outcome") == "rejected").select(
        "src_file", "byte_offset", "line", "reject_reason")


# ---------------------------------------------------------------- jobs


def clean_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store accepted and rejected lines (refusing an existing output) and return the cleaned table."""
    out = out or run_dir(spark, "clean_transactions")
    store_cleaned(txn_lines(spark, root), out)
    return read_cleaned(spark, out)


def job_counters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counters gathered while the cleaner runs: lines and bytes read, rows accepted and rejected."""
    out = out or run_dir(spark, "job_counters")
    obs = Observation("clean_counters")
    store_cleaned(txn_lines(spark, root), out, observation=obs)
    m = obs.get
    rows = [("input", "lines", m["lines"]), ("input", "bytes", m["bytes"] or 0),
            ("output", "accepted", m["accepted"]), ("output", "rejected", m["rejected"])]
    return spark.createDataFrame(rows, "group string, name string, value bigint")


def state_product_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts per (state, product), stored as a tab-separated text folder."""
    out = out or run_dir(spark, "state_product_summary")
    summary = cut_lineage(retail.state_product_counts(cleaned(spark, root)))
    write_delimited(summary, out)
    return summary


def transactions_by_state(spark: SparkSession, root: str) -> DataFrame:
    return retail.transactions_by_state(cleaned(spark, root))


def transactions_by_product(spark: SparkSession, root: str) -> DataFrame:
    return retail.transactions_by_product(cleaned(spark, root))


def product_region_view(spark: SparkSession, root: str, product: str = "kibble-classic") -> DataFrame:
    return retail.product_by_region(retail.state_product_counts(cleaned(spark, root)), product)


def revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    return retail.revenue_by_state(cleaned(spark, root))


def distinct_customers(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    return retail.distinct_customers(cleaned(spark, root), cap)


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return retail.price_histogram(cleaned(spark, root))


def product_histogram_report(spark: SparkSession, root: str) -> DataFrame:
    from storeline.operators.aggregates import histogram_report

    summary = retail.state_product_counts(cleaned(spark, root))
    return histogram_report(summary, ["state"], "n")


def product_name_extremes(spark: SparkSession, root: str) -> DataFrame:
    return retail.product_name_extremes(cleaned(spark, root))


def customer_numeric_ids(spark: SparkSession, root: str, with_state: bool = True) -> DataFrame:
    return retail.customer_numeric_ids(cleaned(spark, root), with_state)


def catalog_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    return retail.catalog_price_lookup(cleaned(spark, root), read_table(spark, root, "store_catalog"))


def parse_store_locations(spark: SparkSession, root: str) -> DataFrame:
    return retail.parse_store_locations(read_table(spark, root, "store_locations"))


def purchase_preferences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hashed (user, item, 1.0) rows: stored as a table (replaced on rerun) and exported as 'user,item,1' text."""
    out = out or run_dir(spark, "purchase_preferences")
    prefs = rec.preferences(cleaned(spark, root))
    materialize(prefs, f"{out}/table", mode="overwrite")
    stored = spark.read.parquet(f"{out}/table")
    stored.select(F.concat_ws(",", "user_id", "item_id", F.lit("1")).alias("value")).write.mode("overwrite").text(
        f"{out}/text")
    return stored


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    return rec.item_similarity(rec.preferences(cleaned(spark, root)))


def recommend_products(spark: SparkSession, root: str, users: list[int] | None = None,
                       out: str | None = None) -> DataFrame:
    """Top-4 recommendations per user, written as 'user,item,score' text."""
    out = out or run_dir(spark, "recommend_products")
    prefs = stored(rec.preferences(cleaned(spark, root)), "recommend_products-preferences")
    recs = stored(rec.recommend(prefs, rec.item_similarity(prefs), users), "recommend_products-table")
    recs.select(F.concat_ws(",", "user_id", "item_id", "score").alias("value")).write.text(out)
    return recs


def recommendation_hits(spark: SparkSession, root: str) -> DataFrame:
    """How often the recommendations bring back each customer's newest product when it is hidden from them."""
    return rec.recommendation_hits(stored(rec.preferences(cleaned(spark, root), "ts"), "recommendation_hits-purchases"))


def missing_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales that never arrived intact: gaps in the stores' running transaction numbers."""
    return retail.missing_sales(cleaned(spark, root))


def mirror_delivery_folders(spark: SparkSession, root: str, legs: int = 2, out: str | None = None) -> DataFrame:
    """Cleaned sales written to folders named like the last ``legs`` parts of their delivery's path, and counted there."""
    out = out or run_dir(spark, "mirror_delivery_folders")
    txns = cleaned(spark, root)
    write_mirrored(txns, out, "src_file", legs)
    return read_mirrored(spark, out, txns.schema).groupBy("path").agg(F.count("*").alias("n"))


def customer_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One page per customer with purchases and recommendations, written as JSON documents."""
    out = out or run_dir(spark, "customer_pages")
    txns = stored(cleaned(spark, root), "customer_pages-sales")
    prefs = stored(rec.preferences(txns), "customer_pages-preferences")
    recs = rec.recommend(prefs, rec.item_similarity(prefs))
    pages = stored(rec.customer_pages(txns, recs), "customer_pages-table")
    pages.select(F.col("page").alias("value")).write.text(out)
    return pages


def cluster_regions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    summary = cut_lineage(retail.state_product_counts(cleaned(spark, root)))
    return rec.cluster_regions(summary, k)


def retail_end_to_end(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole chain, each stage reading only its predecessors' stored outputs.

    Outputs (replaced on a rerun into the same folder): ``cleaned``,
    ``summary`` (text), ``preferences``, ``recommendations``, ``pages`` (JSON).
    """
    out = out or run_dir(spark, "retail_end_to_end")
    store_cleaned(txn_lines(spark, root), f"{out}/cleaned", mode="overwrite")
    txns = read_cleaned(spark, f"{out}/cleaned")
    write_delimited(retail.state_product_counts(txns), f"{out}/summary", mode="overwrite")
    materialize(rec.preferences(txns), f"{out}/preferences", mode="overwrite")
    prefs = spark.read.parquet(f"{out}/preferences")
    sims_path = f"{out}/similarity"
    materialize(rec.item_similarity(prefs), sims_path, mode="overwrite")
    materialize(rec.recommend(prefs, spark.read.parquet(sims_path)), f"{out}/recommendations", mode="overwrite")
    recs = spark.read.parquet(f"{out}/recommendations")
    materialize(rec.customer_pages(txns, recs), f"{out}/pages", mode="overwrite", fmt="json")
    return spark.read.schema(PAGE_SCHEMA).json(f"{out}/pages")


PAGE_SCHEMA = (
    "store_code string, last_name string, first_name string, user_id bigint, n_purchases bigint, "
    "total_spent decimal(22,2), purchases array<struct<ts:timestamp,txn_id:bigint,product:string,"
    "price:decimal(12,2)>>, recommendations array<struct<item_id:bigint,score:double,rank:int>>, page string"
)


def adhoc_scripts(spark: SparkSession, root: str, scripts: list[str] | None = None,
                  out: str | None = None) -> DataFrame:
    """Run user Spark SQL scripts over the cleaned transactions; each result is stored as output N.

    A script refers to the cleaned table as ``{input}``.  Returns one row per
    script: its number, the folder written and the row count stored.
    """
    out = out or run_dir(spark, "adhoc_scripts")
    scripts = scripts or DEFAULT_SCRIPTS
    txns = cut_lineage(cleaned(spark, root))
    rows = []
    for i, text in enumerate(scripts, start=1):
        res = spark.sql(text, input=txns)
        path = f"{out}/output_{i}"
        res.write.parquet(path)
        rows.append((i, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "script int, output string, n bigint")


DEFAULT_SCRIPTS = [
    "SELECT state, product, count(*) AS n FROM {input} GROUP BY state, product",
    "SELECT state, sum(price) AS revenue FROM {input} GROUP BY state",
]


def daily_sales_load(spark: SparkSession, root: str, days: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Load the deliveries of ``days`` into the daily sales table below ``out``, and return the table."""
    out = out or run_dir(spark, "daily_sales")
    daily_sales.load(read_table(spark, root, "txn_lines"), f"{out}/sales", f"{out}/rejected", days)
    return daily_sales.daily_sales(spark, f"{out}/sales")


# ---------------------------------------------------------------- reference SQL

CLEAN_TRANSACTIONS_SQL = r"""
WITH b AS (
  SELECT src_file, byte_offset, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM txn_lines
), f AS (
  SELECT src_file, byte_offset, line, strpos(body, chr(9)) AS tab,
         left(body, strpos(body, chr(9)) - 1) AS k,
         substr(body, strpos(body, chr(9)) + 1) AS d
  FROM b
), p AS (
  SELECT src_file, byte_offset, line, tab,
         regexp_matches(k, '^[^,]*,[^,]*,') AS k_ok,
         regexp_matches(d, '^[^,]*,[^,]*,[^,]*,[^,]*,') AS d_ok,
         regexp_extract(k, '^([^,]*),([^,]*),(.*)$', 1) AS app,
         regexp_extract(k, '^([^,]*),([^,]*),(.*)$', 2) AS store_code,
         regexp_extract(k, '^([^,]*),([^,]*),(.*)$', 3) AS txn_text,
         regexp_extract(d, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 1) AS first_name,
         regexp_extract(d, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 2) AS last_name,
         regexp_extract(d, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 3) AS date_text,
         regexp_extract(d, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 4) AS price_text,
         regexp_extract(d, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', 5) AS product
  FROM f
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(txn_text, '^[+-]?[0-9]+\z') THEN try_cast(txn_text AS BIGINT) END AS txn_id,
    CASE WHEN regexp_matches(price_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z')
         THEN try_cast(price_text AS DECIMAL(12,2)) END AS price,
    regexp_matches(date_text, '^(Sun|Mon|Tue|Wed|Thu|Fri|Sat) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) (EST|EDT|CST|CDT|MST|MDT|PST|PDT|AKST|AKDT|HST|UTC) ([0-9]{4})\z') AS date_ok,
    string_split(date_text, ' ') AS dp
  FROM p
), u AS (
  SELECT *,
    CASE WHEN date_ok THEN try_cast(
      dp[6] || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], dp[2]) AS VARCHAR), 2, '0')
      || '-' || dp[3] || ' ' || dp[4] AS TIMESTAMP) END AS wall,
    CASE dp[5] WHEN 'EST' THEN -5 WHEN 'EDT' THEN -4 WHEN 'CST' THEN -6 WHEN 'CDT' THEN -5
      WHEN 'MST' THEN -7 WHEN 'MDT' THEN -6 WHEN 'PST' THEN -8 WHEN 'PDT' THEN -7
      WHEN 'AKST' THEN -9 WHEN 'AKDT' THEN -8 WHEN 'HST' THEN -10 WHEN 'UTC' THEN 0 END AS off_h
  FROM t
)
SELECT src_file, byte_offset, app, store_code,
       CASE WHEN strpos(store_code, '_') > 0 THEN substr(store_code, strpos(store_code, '_') + 1) ELSE '' END AS state,
       txn_id, first_name, last_name,
       timezone('UTC', wall - to_hours(off_h)) AS ts,
       price, product
FROM u
WHERE tab > 0 AND k_ok AND d_ok AND txn_id IS NOT NULL AND wall IS NOT NULL AND price IS NOT NULL
"""


def _over_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL})\n{body}"


STATE_PRODUCT_SUMMARY_SQL = _over_clean("SELECT state, product, count(*)::BIGINT AS n FROM clean GROUP BY state, product")
TRANSACTIONS_BY_STATE_SQL = _over_clean("SELECT state, count(*)::BIGINT AS n FROM clean GROUP BY state")
TRANSACTIONS_BY_PRODUCT_SQL = _over_clean("SELECT product, count(*)::BIGINT AS n FROM clean GROUP BY product")
PRODUCT_REGION_VIEW_SQL = _over_clean(
    "SELECT 'US-' || state AS region, count(*)::BIGINT AS n FROM clean WHERE product = 'kibble-classic' GROUP BY state")
REVENUE_BY_STORE_SQL = _over_clean(
    "SELECT state, CAST(sum(price) AS DECIMAL(22,2)) AS revenue, count(*)::BIGINT AS n FROM clean GROUP BY state")
DISTINCT_CUSTOMERS_SQL = _over_clean(
    "SELECT state, count(DISTINCT (last_name, first_name))::BIGINT AS customers FROM clean GROUP BY state")
PRICE_HISTOGRAM_SQL = _over_clean("SELECT state, price, count(*)::BIGINT AS n FROM clean GROUP BY state, price")
PRODUCT_NAME_EXTREMES_SQL = _over_clean(
    "SELECT state, min(product) AS min_product, max(product) AS max_product "
    "FROM clean GROUP BY state")
PRODUCT_HISTOGRAM_REPORT_SQL = _over_clean("""
, f AS (SELECT state, product, count(*)::BIGINT AS n FROM clean GROUP BY state, product),
r AS (SELECT state, n, row_number() OVER (PARTITION BY state ORDER BY n) - 1 AS i, count(*) OVER (PARTITION BY state) AS c FROM f)
SELECT state, count(*)::BIGINT AS distinct_values, min(n)::BIGINT AS min_freq,
       max(CASE WHEN i = c // 2 THEN n END)::BIGINT AS median_freq, max(n)::BIGINT AS max_freq,
       avg(n)::DOUBLE AS mean_freq, stddev_pop(n)::DOUBLE AS std_freq
FROM r GROUP BY state""".replace("\n, f AS", ", f AS", 1))
MISSING_SALES_SQL = _over_clean("""
, s AS (SELECT translate(store_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS store, txn_id, min(src_file) AS file FROM clean GROUP BY ALL),
p AS (SELECT *, lag(txn_id) OVER w AS before, lag(file) OVER w AS file_before FROM s WINDOW w AS (PARTITION BY store ORDER BY txn_id))
SELECT store, before + 1 AS first_id, txn_id - 1 AS last_id, file_before, file AS file_after FROM p WHERE txn_id - before > 1""".lstrip())
MIRROR_DELIVERY_FOLDERS_SQL = _over_clean("""
SELECT array_to_string(list_filter(string_split(src_file, '/'), lambda x: x <> '')[-2:], '/') AS path, count(*) AS n FROM clean GROUP BY ALL""")
CATALOG_PRICE_LOOKUP_SQL = _over_clean("""
, e AS (
  SELECT state, pos, entry FROM (
    SELECT state, unnest(products) AS entry, unnest(range(1, len(products) + 1)) AS pos FROM store_catalog)
), c AS (
  SELECT state, pos,
         CASE WHEN strpos(entry, '_') > 0 THEN left(entry, length(entry) - strpos(reverse(entry), '_')) ELSE entry END AS product,
         CASE WHEN strpos(entry, '_') > 0 THEN try_cast(right(entry, strpos(reverse(entry), '_') - 1) AS INTEGER) END AS base
  FROM e
), firsts AS (
  SELECT state, product, CAST(arg_min(base, pos) AS DECIMAL(12,2)) AS list_price FROM c GROUP BY state, product
)
SELECT t.src_file, t.byte_offset, t.state, t.product, t.price, f.list_price
FROM clean t LEFT JOIN firsts f ON t.state = f.state AND t.product = f.product""")
PARSE_STORE_LOCATIONS_SQL = r"""
WITH s AS (
  SELECT line_no, line, regexp_replace(line, ',+$', '') AS stripped FROM store_locations
), p AS (
  SELECT line_no, CASE WHEN length(line) > 0 AND length(stripped) = 0 THEN []::VARCHAR[]
                       ELSE string_split(stripped, ',') END AS parts FROM s
)
SELECT line_no,
  CASE WHEN len(parts) <= 5 THEN parts[1] END AS code,
  CASE WHEN len(parts) <= 5 THEN parts[2] END AS city,
  CASE WHEN len(parts) <= 5 THEN parts[3] END AS country,
  CASE WHEN len(parts) <= 5 THEN parts[4] END AS lat,
  CASE WHEN len(parts) <= 5 THEN parts[5] END AS lon,
  len(parts) <= 5 AS valid
FROM p
"""


def write_routed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned transactions written to one folder per state, then counted back per folder."""
    from storeline.sinks.files import write_routed as _write_routed

    out = out or run_dir(spark, "write_routed")
    txns = cleaned(spark, root)
    _write_routed(txns, out, "state")
    back = spark.read.schema(txns.schema).parquet(out)
    return back.groupBy(F.concat(F.lit("state="), F.coalesce(F.col("state"), F.lit(""))).alias("folder")).agg(
        F.count(F.lit(1)).alias("n"))


WRITE_ROUTED_SQL = _over_clean("SELECT 'state=' || state AS folder, count(*)::BIGINT AS n FROM clean GROUP BY state")


def generate_transactions(spark: SparkSession, root: str, n: int | None = None, seed: int = 42, app: str = "Shop",
                          out: str | None = None) -> DataFrame:
    """Raw transaction lines from the store catalog, written as a text folder (an existing one is replaced).

    ``n`` defaults to the number of raw sales lines in ``root``, so the
    generated volume follows the data set.
    """
    from storeline.operators.generate import generate_transactions as _gen

    out = out or run_dir(spark, "generate_transactions")
    n = n if n is not None else read_table(spark, root, "txn_lines").count()
    rows = cut_lineage(_gen(read_table(spark, root, "store_catalog"), n, seed, app))
    rows.select(F.col("line").alias("value")).write.mode("overwrite").text(out)
    return rows


DELIMITED_COLUMNS = ["app", "store_code", "txn_id", "first_name", "last_name", "date_text", "price", "product"]


def read_delimited_table(spark: SparkSession, root: str) -> DataFrame:
    """Export the accepted transactions as tab-separated files and read them back as a typed table."""
    out = run_dir(spark, "read_delimited_table")
    parsed = retail.parse_transaction_lines(txn_lines(spark, root))
    write_delimited(retail.emit_if(parsed, F.col("reject_reason").isNull(), DELIMITED_COLUMNS), out)
    return read_delimited(spark, out, view="cleaned_transactions")
