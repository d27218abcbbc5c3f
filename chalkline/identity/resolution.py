"""Resolve all records of a child, across schools and admission numbers, to a single identity.

No single attribute is conclusive: IDs are mistyped, names recur, and twins share a birth date and parents. Each
record therefore generates *match keys* (``claims`` in the code), which are attribute combinations sufficient for
a match, and records that share a key are linked. Missing attributes only result in fewer keys. Records are linked
to the first record with each key rather than pairwise, so the work is linear in the record count, not quadratic.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import name_key, recode, without_markers
from chalkline.identity.numbers import parse_identity_number
from chalkline.operators.components import connected_components, relabel_nodes
from chalkline.operators.joins import (
    broadcast_if_small,
    flag_matches,
    adaptive_skew_join,
)
from chalkline.operators.ordering import serial_number
from chalkline.operators.similarity import find_similar_pairs
from chalkline.records import Records
from chalkline.records.keys import SHEET_ORDER, STUDENT, STUDENT_YEAR, YEAR
from chalkline.session import ConcurrentActions
from chalkline.sinks.warehouse import Warehouse
from chalkline.storage import set_down

# Match rules, strongest first. The first two apply even if the records' student IDs differ.
MATCH_RULES = {
    1: "own number and another detail",
    2: "name, birth date and parents",
    3: "name and parents",
    4: "similar name, with own number or with birth date and parents",
    5: "name, birth date and transfer certificate",
}
BY_NUMBER, BY_BIRTH, BY_PARENTS, BY_SIMILAR_NAME, BY_TRANSFER = MATCH_RULES

# The first ID is permanent. One of the others is sometimes reissued when a school readmits a child.
STUDENT_ID_COLUMNS = ("student_aadhar", "pen_number", "apaar_id")

_NAME_COLUMNS = ("student_name", "mother_name", "father_name")
_PARENT_COLUMNS = ("father_aadhar", "mother_aadhar", "phone_no", "parent_names")
_MERGED_COLUMNS = (*_NAME_COLUMNS, "dob", *STUDENT_ID_COLUMNS)
_CONFLICT_COLUMNS = (*STUDENT_ID_COLUMNS, "gender")
_GENDER_CODES = {"F": 0, "FEMALE": 0, "M": 1, "MALE": 1}
_MATCH_KEY_COLUMNS = ["rule", "digest", "second_digest"]


def extract_match_attributes(
    roster_lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return each line's match attributes, with placeholders nulled and ``applied`` flagging transfer requests."""
    cleaned = flag_matches(roster_lines, transfers, STUDENT_YEAR, "applied").select(
        *STUDENT_YEAR,
        *SHEET_ORDER,
        "applied",
        "dob",
        recode("gender", _GENDER_CODES).alias("gender"),
        *(without_markers(name).alias(name) for name in _NAME_COLUMNS),
        *(
            parse_identity_number(name, 8, 18).alias(name)
            for name in STUDENT_ID_COLUMNS
        ),
        *(
            parse_identity_number(name).alias(name)
            for name in ("father_aadhar", "mother_aadhar")
        ),
        parse_identity_number("phone_no", 10, 12).alias("phone_no"),
    )
    parent_names = F.concat(
        name_key("mother_name"), F.lit(" "), name_key("father_name")
    )
    name_keys = {"name": name_key("student_name"), "parent_names": parent_names}
    return set_down(cleaned.withColumns(name_keys))


def find_placeholder_ids(attributes: DataFrame) -> DataFrame:
    """Find student IDs shared by different children, which are unusable for matching.

    Returns the columns ``filler`` (the ID) and ``n_lines``. Differing names alone do not make an ID a placeholder:
    the birth dates and all comparable parent attributes must differ too.
    """

    def varies(name: str) -> Column:
        value_hash = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.min(value_hash) != F.max(value_hash)

    parents_differ = F.least(
        *(varies(name) | (F.count(name) < 2) for name in _PARENT_COLUMNS)
    )
    return (
        attributes.select(
            "name",
            "dob",
            *_PARENT_COLUMNS,
            F.explode(F.array_compact(F.array(*STUDENT_ID_COLUMNS))).alias("filler"),
        )
        .groupBy("filler")
        .agg(
            F.count("*").alias("n_lines"),
            (varies("name") & varies("dob") & parents_differ).alias("is_filler"),
        )
        .filter("is_filler")
        .drop("is_filler")
    )


def _nullify_placeholder_ids(
    attributes: DataFrame, placeholder_ids: DataFrame
) -> DataFrame:
    """Replace placeholder IDs with null. Only non-null IDs are joined, so that null does not become a hot key."""
    line_ids = attributes.select(
        *SHEET_ORDER,
        F.explode(F.array_compact(F.array(*STUDENT_ID_COLUMNS))).alias("filler"),
    )
    invalid_ids = adaptive_skew_join(
        line_ids,
        broadcast_if_small(placeholder_ids.select("filler")),
        ["filler"],
        "left_semi",
    )
    flagged = attributes.join(
        invalid_ids.groupBy(*SHEET_ORDER).agg(F.collect_set("filler").alias("bad")),
        SHEET_ORDER,
        "left",
    )
    cleaned_ids = {
        name: F.when(
            ~F.array_contains("bad", F.col(name)).eqNullSafe(True), F.col(name)
        )
        for name in STUDENT_ID_COLUMNS
    }
    return flagged.withColumns(cleaned_ids).drop("bad")


def _build_match_key(rule: int, *columns: str) -> Column:
    """Build a match key as a 128-bit hash of ``columns`` to keep shuffles small; null if any column is null."""
    columns_sql = ", ".join(columns)
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    key_sql = f"struct({rule} AS rule, xxhash64({columns_sql}) AS digest, xxhash64({rule}, {columns_sql}) AS second_digest)"
    return F.expr(f"CASE WHEN {is_complete} THEN {key_sql} END")


def _explode_match_keys(attributes: DataFrame, claims: list[Column]) -> DataFrame:
    conflict_columns = (F.col(name).cast("bigint") for name in _CONFLICT_COLUMNS)
    return attributes.select(
        "record", *conflict_columns, F.inline(F.array(*claims))
    ).filter(F.isnotnull("rule"))


def _build_exact_match_keys(attributes: DataFrame) -> DataFrame:
    """Build the match keys for the exact rules.

    A student ID must be corroborated by the name, the birth date or a second ID. Keys based on parents include
    the student's name to distinguish siblings.
    """
    id_key_columns = [
        *combinations(STUDENT_ID_COLUMNS, 2),
        *(
            (id_column, other)
            for id_column in STUDENT_ID_COLUMNS
            for other in ("name", "dob")
        ),
    ]
    claims = [
        *(_build_match_key(BY_NUMBER, *columns) for columns in id_key_columns),
        *(
            _build_match_key(BY_BIRTH, "name", "dob", parent)
            for parent in _PARENT_COLUMNS
        ),
        *(_build_match_key(BY_PARENTS, "name", parent) for parent in _PARENT_COLUMNS),
    ]
    return _explode_match_keys(
        attributes.select(
            "record", "name", "dob", *_CONFLICT_COLUMNS, *_PARENT_COLUMNS
        ).distinct(),
        claims,
    )


def _build_fuzzy_match_keys(attributes: DataFrame) -> DataFrame:
    """Build match keys for names within an edit distance of two that share a blocking key.

    The blocking key (``anchor``) is either a student ID or a birth date combined with a parent attribute.
    """
    parent_dob_keys = (
        F.concat(parent, F.lit(" "), F.col("dob").cast("string"))
        for parent in _PARENT_COLUMNS
    )
    blocking_key = F.explode(F.array(*STUDENT_ID_COLUMNS, *parent_dob_keys)).alias(
        "anchor"
    )
    blocked = attributes.select(
        "record", *_CONFLICT_COLUMNS, "name", blocking_key
    ).dropna(subset=["anchor", "name"])
    name_hash = F.xxhash64("name")
    multi_name_blocks = (
        blocked.groupBy("anchor")
        .agg((F.min(name_hash) != F.max(name_hash)).alias("varies"))
        .filter("varies")
    )
    candidates = set_down(
        adaptive_skew_join(blocked, multi_name_blocks, ["anchor"], "left_semi")
    )
    similar_names = find_similar_pairs(candidates, ["anchor"], "name").withColumn(
        "name", F.explode(F.array("text_a", "text_b"))
    )
    fuzzy_matches = adaptive_skew_join(
        candidates, similar_names, ["anchor", "name"], "inner"
    )
    return _explode_match_keys(
        fuzzy_matches, [_build_match_key(BY_SIMILAR_NAME, "anchor", "text_a", "text_b")]
    )


def _is_strong_rule() -> Column:
    return F.col("rule").isin(BY_NUMBER, BY_BIRTH)


def _has_multiple_values(name: str) -> Column:
    """Aggregate function: return whether a column has multiple values; null if fewer than two records have any."""
    record_with_value = F.when(F.isnotnull(name), F.col("record"))
    return F.when(
        F.min(record_with_value) < F.max(record_with_value), F.min(name) != F.max(name)
    )


def _has_conflict(all_numbered: Column, readmitted: Column) -> Column:
    """Aggregate function: return whether the available attributes indicate different children, such as twins.

    Different permanent IDs are a conflict. If every record has the same permanent ID (``all_numbered``), there is
    no conflict. Otherwise, records conflict if their genders differ or if all other comparable IDs differ. A child
    who may have been ``readmitted`` is allowed one reissued ID.
    """
    permanent_id_differs, *other_ids_differ = map(
        _has_multiple_values, STUDENT_ID_COLUMNS
    )
    all_others_differ = F.least(
        *(
            F.when(readmitted, differs.eqNullSafe(True)).otherwise(differs)
            for differs in other_ids_differ
        )
    )
    return F.coalesce(
        F.when(permanent_id_differs | all_numbered, permanent_id_differs),
        F.greatest(_has_multiple_values("gender"), all_others_differ),
        F.lit(False),
    )


def _build_match_edges(claims: DataFrame) -> DataFrame:
    """Build edges from the first record with each shared match key to all records with it, tagged by ``rule``.

    A weak key is dropped if its records clearly conflict. Ambiguous cases are left to ``_resolve_components``.
    """
    claims = set_down(claims)
    conflict = _has_conflict(
        all_numbered=F.lit(True), readmitted=F.col("rule") != BY_TRANSFER
    ).alias("conflict")
    valid_keys = (
        claims.groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.min("record").alias("a"), F.max("record").alias("last"), conflict)
        .filter((F.col("a") < F.col("last")) & (_is_strong_rule() | ~F.col("conflict")))
    )
    return adaptive_skew_join(claims, valid_keys, _MATCH_KEY_COLUMNS, "inner").select(
        "a", F.col("record").alias("b"), "rule"
    )


def _build_transfer_match_keys(attributes: DataFrame) -> DataFrame:
    """Build match keys on name and birth date alone for students who transferred.

    Exactly two records must share the name and birth date, and one must end with a transfer certificate before
    the other begins. The pair is rejected if both the mother's and the father's names differ.
    """
    enrollments = (
        attributes.dropna(subset=["name", "dob"])
        .groupBy("name", "dob", "record")
        .agg(
            F.min(YEAR).alias("came_in"),
            F.when(
                F.max(F.when(F.col("applied"), F.col(YEAR))) == F.max(YEAR), F.max(YEAR)
            ).alias("left_in"),
            *(
                F.max(name_key(parent)).alias(parent)
                for parent in ("mother_name", "father_name")
            ),
        )
    )
    parents_differ = (
        _has_multiple_values("mother_name") & _has_multiple_values("father_name")
    ).eqNullSafe(True)
    is_transfer = (
        (F.count("*") == 2) & (F.min("left_in") < F.max("came_in")) & ~parents_differ
    )
    transfers = (
        enrollments.groupBy("name", "dob")
        .agg(is_transfer.alias("is_move"))
        .filter("is_move")
    )
    return _explode_match_keys(
        adaptive_skew_join(attributes, transfers, ["name", "dob"], "left_semi"),
        [_build_match_key(BY_TRANSFER, "name", "dob")],
    )


def _resolve_components(
    edges: DataFrame, attributes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges retained after conflict resolution, and their connected components.

    A chain of weak edges can merge two children through a record that lacks their distinguishing attributes, so
    a component with conflicting records keeps only its strong edges. Records that overlap in a year are not
    treated as a readmission.
    """
    components = set_down(connected_components(edges))
    component_attributes = attributes.join(components, F.col("record") == F.col("node"))
    permanent_id_record_count = F.count_distinct(
        F.when(F.isnotnull(STUDENT_ID_COLUMNS[0]), F.col("record"))
    )
    years_disjoint = F.count_distinct(YEAR) == F.count_distinct("record", YEAR)
    has_conflict = _has_conflict(
        permanent_id_record_count == F.count_distinct("record"), years_disjoint
    ).alias("is_torn")
    conflicting_components = (
        component_attributes.groupBy("component").agg(has_conflict).filter("is_torn")
    )
    conflicting_nodes = set_down(
        adaptive_skew_join(
            components, conflicting_components, ["component"], "left_semi"
        ).select("node")
    )
    if conflicting_nodes.isEmpty():
        return edges, components
    flagged = flag_matches(edges, conflicting_nodes.toDF("a"), ["a"], "is_doubtful")
    retained_edges = flagged.filter(_is_strong_rule() | ~F.col("is_doubtful"))
    rebuilt_components = connected_components(retained_edges.filter("is_doubtful"))
    return retained_edges, set_down(
        components.join(conflicting_nodes, "node", "left_anti").unionByName(
            rebuilt_components
        )
    )


def _merge_attributes(attributes: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute per identity, and list the attributes that conflict."""

    def latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.isnotnull(name), F.struct(YEAR, *SHEET_ORDER))
        ).alias(name)

    conflicting_columns = (
        F.when(F.min(name) != F.max(name), name)
        for name in ("name", "dob", *STUDENT_ID_COLUMNS)
    )
    conflicts = F.nullif(F.concat_ws(", ", *conflicting_columns), F.lit("")).alias(
        "conflicts"
    )
    return attributes.groupBy("identity").agg(
        *map(latest_non_null, _MERGED_COLUMNS), conflicts
    )


def student_identities(attributes: DataFrame, placeholder_ids: DataFrame) -> DataFrame:
    """Return one row per student record with its identity, strongest match rule and merged attributes.

    Each identity is keyed by its smallest record, ordered by school and admission number.
    """
    record_ids = serial_number(
        attributes.select(*STUDENT).distinct(), "record", STUDENT
    )
    attributes = set_down(
        adaptive_skew_join(
            _nullify_placeholder_ids(attributes, placeholder_ids),
            record_ids,
            STUDENT,
            "inner",
        ).drop(*STUDENT)
    )
    with ConcurrentActions(attributes.sparkSession) as executor:
        exact_edges_future = executor.start(
            _build_match_edges,
            _build_exact_match_keys(attributes).union(
                _build_transfer_match_keys(attributes)
            ),
        )
        fuzzy_edges = _build_match_edges(_build_fuzzy_match_keys(attributes))
    edges, components = _resolve_components(
        set_down(exact_edges_future.result().union(fuzzy_edges)), attributes
    )

    def assign_identity(df: DataFrame) -> DataFrame:
        return relabel_nodes(
            df.withColumn("identity", F.col("record")), "identity", components
        )

    strongest_rules = edges.groupBy(F.col("b").alias("record")).agg(
        recode(F.min("rule"), MATCH_RULES).alias("linked_by")
    )
    identity_aggs = {
        f"identity_{name}": F.min_by(name, "record") for name in STUDENT
    } | {"n_records": F.count("*")}
    identities = (
        assign_identity(record_ids)
        .groupBy("identity")
        .agg(*(expr.alias(name) for name, expr in identity_aggs.items()))
    )
    golden_records = identities.join(
        _merge_attributes(assign_identity(attributes)), "identity"
    )
    members = adaptive_skew_join(
        assign_identity(record_ids).join(strongest_rules, "record", "left"),
        golden_records,
        ["identity"],
        "inner",
    )
    return members.select(
        *STUDENT, *identity_aggs, "linked_by", *_MERGED_COLUMNS, "conflicts"
    )


def resolve_student_identities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each student record to an identity by matching on names, parents, birth dates and IDs.

    IDs discarded as placeholders are written to a rejects table.
    """
    records = Records(spark, input_dir)
    attributes = extract_match_attributes(records.roster_lines, records.transfers)
    rejects_table = Warehouse(spark, output_dir).rejects(
        "student_identities/filler_numbers"
    )
    rejects_table.replace(find_placeholder_ids(attributes))
    return student_identities(attributes, rejects_table.read())
