"""Tests for family grouping, duplicate detection and identity resolution. All names and ID numbers are synthetic."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from itertools import combinations

from chalkline import identity
from chalkline.identity import duplicates
from chalkline.identity.resolution import find_placeholder_ids, student_identities
from chalkline.sinks.warehouse import Warehouse
from tests.support import collect_rows

FATHER = "100000000001"
MOTHER = "100000000002"
STEPFATHER = "100000000003"


def make_student(
    adm_no: str, name: str | None = None, dob: str | None = None, **columns
) -> dict:
    return {"adm_no": adm_no, "student_name": name, "dob": dob, **columns}


def collect_identities(
    spark, landing_dir: str, output_dir: str | None = None
) -> list[list[str]]:
    """Return the sorted admission numbers of each resolved identity."""
    adm_nos_by_identity = defaultdict(list)
    for row in identity.resolve_student_identities(
        spark, landing_dir, output_dir
    ).collect():
        adm_nos_by_identity[row.identity_adm_no].append(row.adm_no)
    return sorted(map(sorted, adm_nos_by_identity.values()))


def test_family_groups_link_transitively_and_ignore_placeholder_ids(spark, landed):
    roster = [
        make_student("1", father_aadhar=FATHER, school_id=2),
        make_student("2", father_aadhar="1000 0000 0001"),
        make_student("2", mother_aadhar=MOTHER, academic_year="2025-26"),
        make_student("3", father_aadhar=MOTHER, mother_aadhar=STEPFATHER),
        make_student("4", father_aadhar="111111111111", mother_aadhar="12345"),
        make_student("5", father_aadhar="111111111111", mother_aadhar="12345"),
    ]
    families_df = identity.family_groups(spark, landed(roster_rows=roster))
    actual = collect_rows(
        families_df, "adm_no", "head_adm_no", "family_size", "n_schools"
    )
    assert actual == [
        ("1", "2", 3, 2),
        ("2", "2", 3, 2),
        ("3", "2", 3, 2),
        ("4", "4", 1, 1),
        ("5", "5", 1, 1),
    ]


def test_finds_all_similar_name_pairs_across_shards(spark, landed, monkeypatch):
    monkeypatch.setattr(duplicates, "_STUDENTS_PER_SHARD", 4)
    names = ["an ka"] * 15 + ["ANKE"] * 9 + ["ÄNKA"]
    roster = [
        make_student(f"{index:02d}", name, "1-1-2015")
        for index, name in enumerate(names)
    ]
    non_matches = [
        make_student("90", "ANKA", "2-1-2015"),
        make_student("91", "BOROVA", "1-1-2015"),
        make_student("92", " ", "1-1-2015"),
    ]
    pairs_df = identity.similar_student_records(
        spark, landed(roster_rows=roster + non_matches)
    )
    assert collect_rows(pairs_df, "adm_no_a", "adm_no_b") == list(
        combinations([row["adm_no"] for row in roster], 2)
    )


def test_each_match_rule_links_duplicates_without_false_positives(spark, landed):
    parents = {"mother_name": "MIRA KOL", "father_name": "TOVAN KOL"}
    duplicate_pairs = {
        "a": [
            make_student(f"a{n}", name, "1-1-2015", pen_number="20000001")
            for n, name in ((1, "ANKA"), (2, "A. RUL"))
        ],
        "b": [
            make_student(
                f"b{n}",
                "BORO",
                "2-1-2015",
                father_aadhar=FATHER,
                pen_number=f"3000000{n}",
            )
            for n in (1, 2)
        ],
        "c": [
            make_student("c1", "CIDA KOL", None, **parents),
            make_student("c2", "Cida  Kol", "3-1-2015", **parents),
        ],
        "d": [
            make_student("d1", "DUVOREK", "4-1-2015", **parents),
            make_student("d2", "DUVORAK", "4-1-2015", **parents),
        ],
        "e": [
            make_student("e1", "EMUL", "5-1-2015"),
            make_student(
                "e2", "EMUL", "5-1-2015", school_id=2, academic_year="2025-26"
            ),
        ],
    }
    twins = [
        make_student(
            "t1",
            "TIMAL",
            "6-1-2015",
            father_aadhar=MOTHER,
            student_aadhar="400000000001",
        ),
        make_student(
            "t2",
            "TIMAR",
            "6-1-2015",
            father_aadhar=MOTHER,
            student_aadhar="400000000002",
        ),
        make_student(
            "u1",
            "ULMA",
            "9-1-2015",
            phone_no="5550100001",
            pen_number="50000001",
            apaar_id="60000001",
        ),
        make_student(
            "u2",
            "ULMO",
            "9-1-2015",
            phone_no="5550100001",
            pen_number="50000002",
            apaar_id="60000002",
        ),
    ]
    same_name_rows = [
        make_student(f"n{n}", "NOLA", "7-1-2015", mother_name="nan", father_name="nan")
        for n in (0, 1)
    ]
    placeholder_id_rows = [
        make_student(f"f{n}", "FGHIJK"[n] * 9, f"8-{n + 1}-2015", pen_number="12345678")
        for n in range(6)
    ]
    non_matches = [*twins, *same_name_rows, *placeholder_id_rows, make_student("blank")]
    roster = [*(row for rows in duplicate_pairs.values() for row in rows), *non_matches]

    resolved_df = identity.resolve_student_identities(
        spark, landed(roster_rows=roster, transfer_rows=[{"adm_no": "e1"}])
    )
    by_adm_no = {row.adm_no: row for row in resolved_df.collect()}
    assert len(by_adm_no) == len(roster)
    for prefix, rule in zip(duplicate_pairs, identity.resolution.MATCH_RULES.values()):
        assert {by_adm_no[f"{prefix}{n}"][3:6] for n in (1, 2)} == {
            (f"{prefix}1", 2, rule)
        }
    assert all(
        by_adm_no[row["adm_no"]][3:6] == (row["adm_no"], 1, None) for row in non_matches
    )
    assert (
        str(by_adm_no["c1"].dob),
        by_adm_no["c1"].conflicts,
        by_adm_no["b1"].conflicts,
    ) == ("2015-01-03", None, "pen_number")


def test_merges_name_variants_but_not_conflicting_records(spark, landed, out):
    name_variants = [
        "ANKA RUL",
        "A. RUL",
        "RUL ANKA",
        "ANKA R",
        "ANKHA ROOL",
        "MISS RUL",
    ]
    roster = [
        make_student(f"a{n}", name, "1-1-2015", student_aadhar="700000000001")
        for n, name in enumerate(name_variants)
    ]
    roster += [
        make_student(
            f"f{n}", name, dob, pen_number="12345678", phone_no=f"555010001{n}"
        )
        for n, (name, dob) in enumerate(
            [("FALO", "2-1-2015"), ("GURIM", "2-1-2015"), ("HESTA", "3-1-2015")]
        )
    ]
    roster += [
        make_student("n1", "NOLA", "4-1-2015", student_aadhar="700000000002"),
        make_student(
            "n2",
            "NOLA",
            "4-1-2015",
            student_aadhar="700000000003",
            academic_year="2025-26",
        ),
        make_student("p1", "PELO", "4-1-2015", mother_name="MIRA", father_name="TOVAN"),
        make_student(
            "p2",
            "PELO",
            "4-1-2015",
            mother_name="SUNA",
            father_name="DORIK",
            academic_year="2025-26",
        ),
        make_student(
            "t1", "RAMA KOL", "5-1-2015", phone_no="5550100001", pen_number="50000001"
        ),
        make_student(
            "t2", "RAJU KOL", "5-1-2015", phone_no="5550100001", pen_number="50000002"
        ),
        make_student("u1", "ULMA", "6-1-2015", phone_no="5550100002", gender="Female"),
        make_student("u2", "ULMO", "6-1-2015", phone_no="5550100002", gender="male"),
    ]
    # w2 has no student ID and weakly matches both w1 and w3, whose student IDs conflict.
    roster += [
        make_student(
            "w1", "WIRA", phone_no="5550100003", student_aadhar="700000000004"
        ),
        make_student("w2", "WIRA", phone_no="5550100003", father_aadhar=FATHER),
        make_student("w3", "WIRA", father_aadhar=FATHER, student_aadhar="700000000005"),
        make_student("w4", "WIRA", student_aadhar="700000000005"),
    ]
    clusters = collect_identities(
        spark,
        landed(roster_rows=roster, transfer_rows=[{"adm_no": "n1"}, {"adm_no": "p1"}]),
        out,
    )
    assert [cluster for cluster in clusters if len(cluster) > 1] == [
        [f"a{n}" for n in range(6)],
        ["w3", "w4"],
    ]
    assert collect_rows(
        Warehouse(spark, out).rejects("student_identities/filler_numbers").read()
    ) == [("12345678", 3)]


def test_resolves_synthetic_identities_with_high_precision_and_recall(spark, landed):
    """Resolve similarly named twins sampled from a small pool of names and birth dates, with randomly missing fields."""
    rng, roster = random.Random(1), []
    names = ["".join(rng.choices(string.ascii_uppercase, k=7)) for _ in range(25)]
    for family_id in range(150):
        name = rng.choice(names)
        dob = f"{rng.randint(1, 5)}-1-2015"
        family_fields = {
            "father_aadhar": f"2{family_id:011}",
            "mother_aadhar": f"3{family_id:011}",
            "phone_no": f"55501{family_id:05}",
        }
        for twin_no in range(2):
            student_fields = {
                "student_aadhar": f"4{twin_no}{family_id:010}",
                "pen_number": f"5{twin_no}{family_id:09}",
                "dob": dob,
            }
            all_fields = {
                **family_fields,
                **student_fields,
                "gender": rng.choice(["Male", "Female"]),
            }
            for record_no in range(rng.randint(1, 3)):
                sampled_fields = {
                    key: value
                    for key, value in all_fields.items()
                    if rng.random() < 0.85
                }
                roster.append(
                    make_student(
                        f"{family_id}.{twin_no}/{record_no}",
                        name[rng.random() < 0.2 :] + "AU"[twin_no],
                        **sampled_fields,
                    )
                )

    predicted_pairs = {
        pair
        for cluster in collect_identities(spark, landed(roster_rows=roster))
        for pair in combinations(cluster, 2)
    }
    all_pairs = combinations(sorted(row["adm_no"] for row in roster), 2)
    true_pairs = {
        (left, right)
        for left, right in all_pairs
        if left.split("/")[0] == right.split("/")[0]
    }
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
