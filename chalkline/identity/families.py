"""Group students into families by their parents' identity numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.identity.numbers import parse_identity_number
from chalkline.operators.components import connected_components, relabel_nodes
from chalkline.operators.joins import adaptive_skew_join
from chalkline.records import Records
from chalkline.records.keys import STUDENT
from chalkline.storage import set_down


def build_families(roster_lines: DataFrame) -> DataFrame:
    """Return one row per student with their family's head (smallest student key), size and school count.

    Families are the connected components of a graph whose nodes are parent IDs, where each student links the IDs
    of their own parents. Siblings are never paired directly, so the edge count stays linear in the number of
    students even when very many of them share an ID.
    """
    parent_ids = F.array(
        *(
            parse_identity_number(name).cast("bigint")
            for name in ("father_aadhar", "mother_aadhar")
        )
    )
    student_parents = set_down(
        roster_lines.select(*STUDENT, F.explode(parent_ids).alias("number")).distinct()
    )
    students = student_parents.groupBy(*STUDENT).agg(F.min("number").alias("family"))
    edges = adaptive_skew_join(
        student_parents.dropna(), students, STUDENT, "inner"
    ).selectExpr("family AS a", "number AS b")

    members = relabel_nodes(students.dropna(), "family", connected_components(edges))
    head = F.min(F.struct(*STUDENT))
    summaries = members.groupBy("family").agg(
        head["school_id"].alias("head_school_id"),
        head["adm_no"].alias("head_adm_no"),
        F.count("*").alias("family_size"),
        F.count_distinct("school_id").alias("n_schools"),
    )
    singletons = students.filter(F.isnull("family")).selectExpr(
        *STUDENT,
        "school_id AS head_school_id",
        "adm_no AS head_adm_no",
        "1L AS family_size",
        "1L AS n_schools",
    )
    return (
        adaptive_skew_join(members, summaries, ["family"], "inner")
        .drop("family")
        .unionByName(singletons)
    )


def family_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group students linked transitively by shared parents, across schools, for sibling concessions and reminders."""
    return build_families(Records(spark, input_dir).roster_lines)
