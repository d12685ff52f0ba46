"""Retail operators: raw sales lines to typed transactions and their summaries.

A raw sales line looks like::

    app,storeCode_ST,txn_id<TAB>first,last,<clock text>,price,product

The cleaner splits it without ever failing: every line is either accepted,
with typed columns, or rejected with a reason.  All summaries below take the
accepted transactions and are single aggregations that Spark plans with a
map-side partial aggregate, so a hot state or product (one store sells a
third of all rows) never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions.hashing import utf16_hash32
from storeline.functions.timeparse import with_store_clock
from storeline.operators.ordering import global_lag

CLEAN_COLUMNS = [
    "src_file", "byte_offset", "app", "store_code", "state", "txn_id",
    "first_name", "last_name", "ts", "price", "product",
]

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _drop_one_trailing_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def state_of(store_code: Column) -> Column:
    """The part of a store code after its first '_' ('' when there is none)."""
    pos = F.instr(store_code, "_")
    return F.when(pos > 0, store_code.substr(pos + 1, F.length(store_code))).otherwise(F.lit(""))


def parse_transaction_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split raw sales lines into typed fields plus a ``reject_reason`` (null when accepted).

    Keeps every input column and adds ``app, store_code, state, txn_id,
    first_name, last_name, date_text, ts, price, product, reject_reason``.
    Fields of rejected rows hold whatever could be split and carry no meaning.
    """
    body = _drop_one_trailing_cr(F.col(line_col))
    df = lines.withColumn("_body", body).withColumn("_tab", F.instr(F.col("_body"), "\t"))
    df = (
        df.withColumn("_key", F.split(F.substring_index(F.col("_body"), "\t", 1), ",", 3))
        .withColumn("_det", F.split(F.col("_body").substr(F.col("_tab") + 1, F.length(F.col("_body"))), ",", 5))
    )

    def k(i):
        return F.get(F.col("_key"), i)

    def d(i):
        return F.get(F.col("_det"), i)

    df = df.select(
        *lines.columns,
        F.col("_tab"),
        F.size("_key").alias("_nkey"),
        F.size("_det").alias("_ndet"),
        k(0).alias("app"),
        k(1).alias("store_code"),
        k(2).alias("_txn_text"),
        d(0).alias("first_name"),
        d(1).alias("last_name"),
        d(2).alias("date_text"),
        d(3).alias("_price_text"),
        d(4).alias("product"),
    )
    # Casts run only on text that already has the right shape; a failing
    # try_cast is costly, and the shape test is exact about signs and spaces.
    txn_id = F.when(F.col("_txn_text").rlike(_INT_TEXT), F.col("_txn_text").try_cast("bigint"))
    price = F.when(F.col("_price_text").rlike(_DECIMAL_TEXT), F.col("_price_text").try_cast("decimal(12,2)"))
    df = with_store_clock(df.withColumn("txn_id", txn_id).withColumn("price", price), "date_text", "ts")
    reason = (
        F.when(F.col("_tab") == 0, F.lit("no_tab"))
        .when(F.col("_nkey") < 3, F.lit("short_key"))
        .when(F.col("_ndet") < 5, F.lit("short_details"))
        .when(F.col("txn_id").isNull(), F.lit("bad_txn_id"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
    )
    return df.select(
        *lines.columns, "app", "store_code", state_of(F.col("store_code")).alias("state"),
        "txn_id", "first_name", "last_name", "date_text", "ts", "price", "product",
        reason.alias("reject_reason"),
    )


def emit_if(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Zero or one output row per input row: the columns ``cols`` where ``cond`` holds.

    Written as a generator rather than a filter so that later filters are not
    pushed back into, and re-evaluated inside, the parsing expressions.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Accepted transactions, one per parsing input row (repeats stay repeated)."""
    parsed = parse_transaction_lines(lines)
    return emit_if(parsed, F.col("reject_reason").isNull(), CLEAN_COLUMNS)


def rejected_transactions(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with file, offset, the line and the reason."""
    parsed = parse_transaction_lines(lines)
    return emit_if(parsed, F.col("reject_reason").isNotNull(), ["src_file", "byte_offset", "line", "reject_reason"])


def missing_sales(txns: DataFrame) -> DataFrame:
    """Gaps in each store's running transaction numbers: store, first_id, last_id, and the files of the sales around them.

    Store codes that differ only in the case of A-Z are one store.  Stores are
    cut into ranges of numbers, so a large one is checked by many tasks.
    """
    store = F.translate("store_code", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sales = txns.groupBy(store.alias("store"), "txn_id").agg(F.min("src_file").alias("file"))
    steps = global_lag(sales, ["store", "txn_id"], ["store", "txn_id", "file"])
    gap = (F.col("store") == F.col("prev_store")) & (F.col("txn_id") > F.try_add("prev_txn_id", F.lit(1)))
    return steps.where(gap).select("store", F.try_add("prev_txn_id", F.lit(1)).alias("first_id"), F.try_subtract("txn_id", F.lit(1)).alias("last_id"),
                                   F.col("prev_file").alias("file_before"), F.col("file").alias("file_after"))


def state_product_counts(txns: DataFrame) -> DataFrame:
    """Transactions per (state, product)."""
    return txns.groupBy("state", "product").agg(F.count(F.lit(1)).alias("n"))


def transactions_by_state(txns: DataFrame) -> DataFrame:
    return txns.groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def transactions_by_product(txns: DataFrame) -> DataFrame:
    return txns.groupBy("product").agg(F.count(F.lit(1)).alias("n"))


def product_by_region(summary: DataFrame, product: str) -> DataFrame:
    """Map view of one product: region 'US-<state>' and its count."""
    return summary.filter(F.col("product") == F.lit(product)).select(
        F.concat(F.lit("US-"), F.col("state")).alias("region"), F.col("n").cast("bigint").alias("n")
    )


def revenue_by_state(txns: DataFrame) -> DataFrame:
    return txns.groupBy("state").agg(
        F.sum("price").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("n")
    )


def distinct_customers(txns: DataFrame, cap: int | None = None) -> DataFrame:
    """Distinct (last_name, first_name) per state, saturating at cap + 1 when a cap is given.

    Planned as a de-duplication on (state, last, first) followed by a count, so
    the first exchange spreads one big state over many tasks.
    """
    per = txns.select("state", "last_name", "first_name").distinct().groupBy("state").agg(
        F.count(F.lit(1)).alias("customers")
    )
    if cap is not None:
        per = per.withColumn("customers", F.least(F.col("customers"), F.lit(cap + 1).cast("bigint")))
    return per


def price_histogram(txns: DataFrame) -> DataFrame:
    return txns.groupBy("state", "price").agg(F.count(F.lit(1)).alias("n"))


def product_name_extremes(txns: DataFrame) -> DataFrame:
    return txns.groupBy("state").agg(F.min("product").alias("min_product"), F.max("product").alias("max_product"))


def customer_numeric_ids(txns: DataFrame, with_state: bool = True) -> DataFrame:
    """Id per distinct (state, first, last): the 32-bit UTF-16 string hash of 'STATE_first last'."""
    people = txns.select("state", "first_name", "last_name").distinct()
    name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    s = F.concat(F.col("state"), F.lit("_"), name) if with_state else name
    return people.withColumn("id", utf16_hash32(s))


def catalog_products(catalog: DataFrame) -> DataFrame:
    """One row per catalog entry: state, 1-based position, product name and integer base price.

    An entry is 'name_price'; the name is the text before the last '_'.
    """
    e = catalog.select("state", F.posexplode("products").alias("pos", "entry"))
    last = F.length("entry") - F.locate("_", F.reverse("entry")) + 1
    has = F.locate("_", F.reverse("entry")) > 0
    return e.select(
        "state",
        (F.col("pos") + 1).alias("pos"),
        F.when(has, F.col("entry").substr(F.lit(1), last - 1)).otherwise(F.col("entry")).alias("product"),
        F.when(has, F.col("entry").substr(last + 1, F.length("entry")).try_cast("int")).alias("base_price"),
    )


def catalog_price_lookup(txns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog base price of each transaction's (state, product), first entry wins."""
    from storeline.operators.joins import join_side_table

    first = catalog_products(catalog).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("state", "product").orderBy("pos"))
    ).filter("_rn = 1").select("state", "product", F.col("base_price").cast("decimal(12,2)").alias("list_price"))
    return join_side_table(
        txns.select("src_file", "byte_offset", "state", "product", "price"), first, ["state", "product"], how="left"
    ).select("src_file", "byte_offset", "state", "product", "price", "list_price")


def parse_store_locations(locations: DataFrame) -> DataFrame:
    """Store location lines to code, city, country, lat, lon (text, untrimmed).

    Trailing empty fields are dropped; more than five fields make the row invalid.
    """
    stripped = F.regexp_replace(F.col("line"), r",+\z", "")
    only_commas = (F.length("line") > 0) & (F.length(stripped) == 0)
    parts = F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))
    n = F.size(parts)
    valid = n <= 5
    cols = ["code", "city", "country", "lat", "lon"]
    return locations.select(
        "line_no",
        *[F.when(valid, F.get(parts, i)).alias(c) for i, c in enumerate(cols)],
        valid.alias("valid"),
    )
