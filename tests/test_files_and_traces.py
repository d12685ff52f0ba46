"""Binary and text files read back, random sentences, and slots held by task attempts."""

import gzip
from collections import defaultdict

from pyspark.sql import functions as F

from storeline.operators import generators, logs, traces


def test_sentences_fill_each_writers_share(spark):
    vocabulary = {"a", "Über", "dog,", "x" * 30}
    words = spark.createDataFrame([(w,) for w in vocabulary] * 2, "word string")
    records = sorted(map(tuple, generators.generate_text(words, 60_000, 3, 1).collect()))
    assert records == sorted(map(tuple, generators.generate_text(words.repartition(5), 60_000, 3, 1).collect()))
    sizes = defaultdict(list)
    for writer, seq, key, value in records:
        assert 5 <= len(key.split(" ")) <= 9 and 10 <= len(value.split(" ")) <= 99 and set(f"{key} {value}".split(" ")) <= vocabulary
        sizes[writer].append(len((key + value).encode()))
        assert seq == len(sizes[writer])
    assert len(sizes) == 3 and all(sum(s[:-1]) < 20_000 <= sum(s) for s in sizes.values())
    assert generators.generate_text(words.limit(0), 1000, 2, 1).count() == 0


def test_slots_held_by_the_hour(spark):
    hour = traces.HOUR_MS
    # Made up for the test: user, queue, type, start and finish; one ends as another starts, one spans three hours, two hold nothing.
    rows = [("ana", "q", "MAP", 0, 10), ("ana", "q", "MAP", 10, 20), ("ana", "q", "MAP", 5, 12), (None, "q", "MAP", hour - 1, 2 * hour + 1),
            (None, "q", "MAP", hour, hour + 5), ("ana", None, "REDUCE", 7, 7), ("ana", None, "REDUCE", 9, None), ("ana", None, "REDUCE", 0, hour)]
    got = traces.slot_usage(spark.createDataFrame(rows, "user string, queue string, task_type string, start_time long, finish_time long"))
    got = {(r.h, r.user, r.queue, r.task_type): (r.attempts, r.busy_ms, r.peak) for r in got.withColumn("h", F.unix_millis("hour") / hour).collect()}
    assert got == {(0, "ana", "q", "MAP"): (3, 27, 2), (0, None, "q", "MAP"): (1, 1, 1), (1, None, "q", "MAP"): (2, hour + 5, 2),
                   (2, None, "q", "MAP"): (1, 1, 1), (0, "ana", None, "REDUCE"): (1, hour, 1)}


def test_traces_of_whole_and_cut_off_jobs(spark):
    # Made up for the test: one finished job with a retried map, and one whose file ends after its first attempt began.
    lines = ['Job JOBID="job_1" USER="ana" JOB_QUEUE="night" SUBMIT_TIME="5" .', 'Task TASKID="t1" TASK_TYPE="MAP" START_TIME="10" .',
             'MapAttempt TASK_TYPE="MAP" TASKID="t1" TASK_ATTEMPT_ID="t1_0" START_TIME="10" .', 'MapAttempt TASKID="t1" TASK_ATTEMPT_ID="t1_0" TASK_STATUS="FAILED" FINISH_TIME="14" .',
             'MapAttempt TASKID="t1" TASK_ATTEMPT_ID="t1_1" START_TIME="15" .', 'MapAttempt TASKID="t1" TASK_ATTEMPT_ID="t1_1" TASK_STATUS="SUCCESS" FINISH_TIME="25" .',
             'Job JOBID="job_1" FINISH_TIME="30" JOB_STATUS="SUCCESS" .']
    cut = ['Job JOBID="job_2" USER="bo" .', 'ReduceAttempt TASK_TYPE="REDUCE" TASKID="t9" TASK_ATTEMPT_ID="t9_0" START_TIME="soon" .', ""]
    rows = [(f, i, line) for f, part in (("one", lines), ("two", cut)) for i, line in enumerate(part)]
    history = logs.parse_history(spark.createDataFrame(rows, "src_file string, line_no long, line string"))
    jobs = {r.job_id: (r.user, r.queue, r.status, r.submit_time, r.finish_time, r.maps, r.reduces, r.attempts, r.failed_attempts, r.busy_ms) for r in traces.job_traces(history).collect()}
    assert jobs == {"job_1": ("ana", "night", "SUCCESS", 5, 30, 1, 0, 2, 1, 14), "job_2": ("bo", None, None, None, None, 0, 1, 1, 0, 0)}
