"""Reports on what applications log: times of answers, the requests they answer, and kinds of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.plans.logs import log_view
from docsift.session import materialize

ANSWER = r"(?s) res\(([0-9]+)\): (.*)"
FAILED = '{"error":'
FILE = ["host", "log_file"]


def answers(lines: DataFrame) -> DataFrame:
    """Lines that log a service's answer, as 'res(microseconds): text', with app, took_us and failed."""
    took = F.regexp_extract("line", ANSWER, 1)
    found = lines.where(took != "").withColumn("took_us", took.try_cast("long")).where("took_us is not null")
    return found.withColumn("app", F.substring_index("line", " ", 1)).withColumn("failed", F.regexp_extract("line", ANSWER, 2).startswith(FAILED))


def time_report(lines: DataFrame) -> DataFrame:
    """Per day and application: answers, errors, and the exact median, 95th percentile and maximum of their times.

    Equal times are counted first, so a day's busiest application is ranked by
    its different times and not by its answers.
    """
    key = ["day", "app"]
    counts = answers(lines).groupBy(*key, "took_us").agg(F.count("*").alias("n"), F.count_if("failed").alias("errors"))
    upto = F.sum("n").over(Window.partitionBy(*key).orderBy("took_us"))
    ranked = counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(Window.partitionBy(*key)))

    def percentile(percent: int) -> F.Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("took_us")))

    return ranked.groupBy(*key).agg(
        F.sum("n").alias("answers"), F.sum("errors").alias("errors"), percentile(50).alias("p50_us"), percentile(95).alias("p95_us"), F.max("took_us").alias("max_us")
    )


def traced_answers(lines: DataFrame) -> DataFrame:
    """Every answer with the request that it answers: the last one before it in the same file, application and thread, unless another answer came between.

    The lines of one thread of a file are put in order in one task, requests and answers alone.
    """
    thread = F.regexp_extract("line", r"(?s)^[^\[]*\[([^\]]*)\]", 1)
    message = F.regexp_extract("line", r"(?s)^[^\[]*\[[^\]]*\][^ ]* [^ ]* (.*)", 1)
    own = [*FILE, "number", "app", "thread"]
    replied = answers(lines).withColumn("thread", thread).select(*own, "took_us", "failed")
    asked = lines.where(~F.col("line").rlike(ANSWER)).withColumn("app", F.substring_index("line", " ", 1)).withColumn("thread", thread)
    asked = asked.withColumn("path", F.regexp_extract(message, r"^[A-Z]+ (/[^ \t\n]*)", 1)).where("path <> ''").select(*own, "path")
    both = replied.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy(*FILE, "app", "thread").orderBy("number")
    last = F.lag(F.struct("number", "path")).over(before)
    traced = both.withColumn("request", last).where("took_us is not null")
    known = F.col("request.path").isNotNull()
    return traced.select(*FILE, "number", "app", F.when(known, F.col("request.number")).alias("request_number"), "request.path", "took_us", "failed")


def message_patterns(lines: DataFrame) -> DataFrame:
    """Kinds of messages that differ only in their numbers: how many lines and errors each has, and its first and last day."""
    first = F.substring_index("line", "\n", 1)
    message = F.regexp_extract(first, r"(?s)^[^\[]*\[[^\]]*\][^ ]* [^ ]* (.*)", 1)
    placed = first.rlike(r"(?s)^[^\[]*\[[^\]]*\][^ ]* [^ ]* ")
    pattern = F.regexp_replace(F.when(placed, message).otherwise(first), "[0-9]+", "#")
    error = first.contains("[") & F.substring_index(first, "[", 1).contains(" ERROR ")
    return lines.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("lines"), F.count_if(error).alias("errors"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long the logged answers of each application took on each day."""
    return time_report(log_view(spark, base_dir))


def trace_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged answer with the path of its request."""
    return traced_answers(log_view(spark, base_dir).transform(materialize))


def log_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """All logged lines summed up by kind of message."""
    return message_patterns(log_view(spark, base_dir))
