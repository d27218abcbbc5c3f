"""Fuzzy matching to detect likely duplicate student records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import name_key
from chalkline.operators.joins import adaptive_skew_join
from chalkline.operators.similarity import find_similar_pairs
from chalkline.operators.survivors import deduplicate_keep_last
from chalkline.records import Records
from chalkline.records.keys import SHEET_ORDER, STUDENT, YEAR
from chalkline.storage import checkpoint

_STUDENTS_PER_SHARD = 256


def find_similar_students(students: DataFrame) -> DataFrame:
    """Return pairs of students with the same ``dob`` and a ``name`` within an edit distance of two.

    Only distinct names are compared, and the matches are then joined back to the students. Hot keys (many students
    with the same name and birth date) are salted into shards to spread pair generation across tasks.
    """
    students = checkpoint(
        students.select(F.struct(*STUDENT).alias("student"), "dob", "name").dropna()
    )
    name_counts = students.groupBy("dob", "name").agg(F.count("*").alias("holders"))
    exact_matches = name_counts.filter("holders > 1").selectExpr(
        "dob", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    matches = find_similar_pairs(name_counts, ["dob"], "name").unionByName(
        exact_matches
    )

    side_a = students.selectExpr("dob", "name AS text_a", "student AS a")
    side_b = students.selectExpr("dob", "name AS text_b", "student AS b")
    hot_keys = name_counts.filter(F.col("holders") > _STUDENTS_PER_SHARD).select(
        "dob",
        F.col("name").alias("text_b"),
        F.ceil(F.col("holders") / _STUDENTS_PER_SHARD).alias("shards"),
    )
    num_shards = F.coalesce("shards", F.lit(1))
    replicated_a = adaptive_skew_join(
        adaptive_skew_join(matches, side_a, ["dob", "text_a"], "inner"),
        hot_keys,
        ["dob", "text_b"],
    )
    replicated_a = replicated_a.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    salted_b = adaptive_skew_join(side_b, hot_keys, ["dob", "text_b"]).withColumn(
        "shard", F.pmod(F.xxhash64("b"), num_shards)
    )

    pairs = replicated_a.join(salted_b, ["dob", "text_b", "shard"]).filter(
        "distance > 0 OR a < b"
    )
    smaller = F.least("a", "b")
    larger = F.greatest("a", "b")
    return pairs.select(
        *(smaller[name].alias(f"{name}_a") for name in STUDENT),
        *(larger[name].alias(f"{name}_b") for name in STUDENT),
        "dob",
        F.col("distance").alias("name_distance"),
    )


def similar_student_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of students, across all schools, whose latest records have the same birth date and similar names."""
    latest_records = deduplicate_keep_last(
        Records(spark, input_dir).roster_lines, STUDENT, [YEAR, *SHEET_ORDER]
    )
    return find_similar_students(
        latest_records.withColumn("name", name_key("student_name"))
    )
