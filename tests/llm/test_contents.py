"""Personal data and toxicity: base patterns against plain regular expressions, and accuracy on held-out rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeline.llm import personal_data as pii
from storeline.llm import toxicity

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Made up for the test: numbers and addresses that belong to nobody.
EXAMPLES = [f"write to {n}{i}@mail{i}.example.com today" for i, n in enumerate(["ann", "bo", "cy", "di"] * 6)] + [f"call +1 ({200 + i}) 555-{1000 + i} now" for i in range(24)] + ["paid with 4111111111111111 there", "from 10.20.30.40 at night", "version 4.0.1 of 2024", "id a1b2c3d4e5f60718 end"] * 6


def test_patterns_equal_plain_expressions():
    rnd = random.Random(1)
    for _ in range(20_000):
        t = "".join(rnd.choice("ab@@..--+_ 1234567890%()") for _ in range(rnd.randint(0, 40)))
        want = [(0, *m.span()) for m in EMAIL.finditer(t)] + [(1, *m.span()) for m in IP.finditer(t) if pii.is_ip(m[0])]
        want += [(2, *m.span()) for m in CARD.finditer(t) if pii.is_card(m[0])] + [(3, *m.span()) for m in PHONE.finditer(t) if 9 <= len(pii.digits_of(m[0])) <= 15]
        assert pii.pattern_spans(t) == want


def test_long_runs_take_no_quadratic_time():
    for text in ("a" * 200_000 + "@", "1" * 200_000, "1." * 100_000, "+1" + "(" * 200_000, "@" * 100_000):
        pii.pattern_spans(text)


def test_the_model_finds_other_spellings_and_leaves_near_misses():
    model = pii.trained(EXAMPLES)
    found = lambda t: [(pii.KINDS[k], t[a:b]) for k, a, b in pii.all_spans(t, model)[1]]
    assert found("please call (312) 555-0188 now") == [("phone", "(312) 555-0188")]
    assert found("write to eve7 [at] mail9.example.com today") == [("email", "eve7 [at] mail9.example.com")]
    assert found("paid with 4111111111111112 there") == []
    assert found("key e3b3ed3cc8548923d6 and 3 others") == []
    assert pii.masked("call +1 (212) 555-0111 or ann@example.org.", model) == "call [phone] or [email]."


def test_numbers_count_pattern_spans_only(spark):
    # Made up for the test: one address in its usual spelling, one that only the model finds.
    docs = spark.createDataFrame([(1, "write to ann1@mail1.example.com today"), (2, "write to eve7 [at] mail9.example.com today")], "doc_id long, text string")
    usual, other = pii.found_spans(docs, pii.trained(EXAMPLES)).orderBy("doc_id").collect()
    assert (usual.n_email, usual.spans) == (1, "email:9:31")
    assert (other.n_email, other.spans) == (0, "email:9:36")


def test_spans_of_odd_documents(odd_documents):
    got = pii.found_spans(odd_documents, pii.fitted(odd_documents)).collect()
    assert len(got) == 11 and all(r.spans == "" for r in got)


def labelled(spark):
    # Made up for the test: harmless words stand in for insults.
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        words = [rnd.choice("river stone cloud walks under seven green doors while quiet".split()) for _ in range(30)]
        if toxic := i % 5 == 0:
            for _ in range(3):
                words[rnd.randrange(30)] = rnd.choice(["grumbleton", "snorfing", "blathery", "snorfed"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_scores_tell_held_out_documents_apart(spark, odd_documents):
    rows = labelled(spark)
    model = toxicity.fitted(rows, rows.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    scored = rows.where("doc_id % 3 = 0").select("toxic", model.column(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)
    assert all(r.s < 0.5 for r in odd_documents.select(model.column(F.col("text")).alias("s")).collect())
    none = toxicity.fitted(rows, rows.where("toxic = 0").select("doc_id", "toxic"))
    assert rows.select(F.max(none.column(F.col("text")))).first()[0] < 0.01


@pytest.mark.parametrize("partitions", [1, 2])
def test_signs_come_from_all_batches_of_a_task(spark, partitions):
    """All rows are in the first partition; a second one is empty."""
    # Made up for the test: harmless words stand in for insults.
    text = F.when(F.col("id") % 2 == 0, "river stone").when(F.col("id") < 100, "grumbleton").otherwise("snorfing")
    sample = spark.range(0, 200 * partitions, 1, partitions).where("id < 200").select(text.alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    found = toxicity.telling_signs(sample)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {"grumbleton ", "snorfing "} <= set(found) and "river " not in found


def test_stages_on_odd_documents(spark, odd_documents, tmp_path):
    odd_documents.select("doc_id", F.lit(0).alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    nameless = odd_documents.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit("text without an id").alias("text"), *odd_documents.columns[2:])
    for docs in (odd_documents.union(nameless), odd_documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            columns = docs.columns
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert name == "token_ids" or docs.columns == columns
