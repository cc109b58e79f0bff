"""Edge-case tables for a small test lake. All data, including the corrupt records, is synthetic."""

import math
import random
import zipfile
from datetime import timedelta
from decimal import Decimal

from labourlake.variables import CODED_VARIABLES
from tests.support.build import (
    make_archive_row,
    archive_name,
    at,
    bronze_rows,
    make_layout_rows,
    manifest,
    with_file_key,
    page,
    make_record,
    make_release,
    make_respondent,
    join_lines,
    make_worker_record,
    make_zip,
)

NUM_RESPONDENTS = 900

ANSWER_CHOICES = {
    **dict.fromkeys(CODED_VARIABLES, [1, 1, 2, 2, 3]),
    "state": [35, 35, 35, 11, 53, 9],
    "race": [1, 1, 2, 4, 5, 9, 7],
    "employment": [1] * 8 + [2, 0],
    "job_category": [*range(1, 11), 8, 9, 0, 99],
    "sector": [1, 2, 3, 12, 99],
    "age": [0, 17, 25, 25, 40, 64, 104],
    "household_size": [1, 2, 3, 8],
    "weekly_hours": [4, 20, 40, 40, 44],
    "income_usual": [0, 499, 500, 1200, 1200, 1201, 1209, 3500, 90_000_000],
    "income_actual": [0, 800, 1500, 7000],
    "weight": [
        Decimal(text)
        for text in (
            "0",
            "0.1",
            "0.1",
            "0.2",
            "250",
            "731.12345678",
            "9999999.99999999",
        )
    ],
}
TYPED_ONLY_VALUES = {
    "state": [-15],
    "sector": [-3, 70_000],
    "age": [-1],
    "income_usual": [-501],
    "weight": [Decimal(-5)],
}
MALFORMED_VALUES = {
    "age": ["+5", "-5", "1 2", "2147483648", "7\t", "\xb2", "4.0"],
    "sex": ["x", "\x00", "1\x85"],
    "weight": ["1,5", "1.", ".5", "1.123456789", "10000000", "1e3"],
    "income_usual": ["9223372036854775808", "12\r"],
}


def _generate_answers(rng: random.Random, edge_cases: dict) -> dict:
    answers = {}
    for name, defaults in ANSWER_CHOICES.items():
        choices = (
            [None]
            if rng.random() < 0.06
            else edge_cases.get(name, defaults) if rng.random() < 0.1 else defaults
        )
        answers[name] = rng.choice(choices)
    return answers


def _generate_respondents(rng: random.Random) -> list[dict]:
    periods = [
        (2020, 4),
        (2021, 1),
        (2021, 1),
        (2021, 3),
        (2021, 4),
        (2022, 1),
        (2022, 3),
    ]
    return [
        make_respondent(
            respondent_id,
            **with_file_key((rng.choice([1, 1, 2, 700]), *rng.choice(periods))),
            **answers,
        )
        for respondent_id in range(-5, NUM_RESPONDENTS)
        for answers in [
            {
                **_generate_answers(rng, TYPED_ONLY_VALUES),
                "loaded_at": at(rng.randrange(500)),
            }
        ]
    ]


def _generate_file_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_lines(file, count):
        return [
            make_record(
                file[1:], place=f"S\xe3o{n}", **_generate_answers(rng, MALFORMED_VALUES)
            )
            for n in range(count)
        ]

    intact = (1, 2024, 1)
    old_layout = (1, 2023, 1)
    malformed = (1, 2025, 4)
    misaligned = (2, 2024, 2)
    empty_release = (2, 2024, 3)
    crlf = (700, 2025, 4)
    no_layout = (2, 2026, 1)
    no_bronze = (3, 2024, 4)
    no_final_newline = (700, 2024, 1)
    new_release = (3, 2025, 1)
    no_manifest = (5, 2023, 4)
    valid = make_worker_record(malformed[1:], 30)
    lines_by_file = {
        intact: make_lines(intact, 60),
        old_layout: make_lines(old_layout, 40),
        malformed: [
            b"",
            valid,
            valid,
            valid + b"\r",
            valid[:-1] + b"\r",
            valid[:30],
            valid[:30],
            valid + valid,
            b"\r",
            b"\x85\xff",
        ]
        + [
            make_worker_record(malformed[1:], 31, year=1999),
            make_worker_record(malformed[1:], 32, quarter=None),
            *make_lines(malformed, 20),
        ],
        misaligned: [b" " + line[:-1] for line in make_lines(misaligned, 15)],
        empty_release: make_lines(empty_release, 5),
        crlf: [b"\xef\xbb\xbf", *[line + b"\r" for line in make_lines(crlf, 4)]],
        no_layout: make_lines(no_layout, 3),
        no_final_newline: make_lines(no_final_newline, 4),
        no_manifest: make_lines(no_manifest, 2),
    }
    bronze = [
        row for file, lines in lines_by_file.items() for row in bronze_rows(file, lines)
    ]
    bronze += rng.sample(bronze, 25) + bronze[:1] * 70
    rng.shuffle(bronze)

    full_text = join_lines(lines_by_file[old_layout] + make_lines(old_layout, 2))
    no_bronze_text = join_lines(make_lines(no_bronze, 6))
    uncompressed_zip = make_zip(
        {"a.txt": b"checked by a CRC\n" * 9}, zipfile.ZIP_STORED
    )
    archives = [
        make_archive_row(
            intact,
            make_zip(
                {
                    "notes.pdf": b"%PDF",
                    "dir/DATA.TXT": join_lines(lines_by_file[intact]),
                }
            ),
        ),
        make_release(
            intact,
            join_lines(lines_by_file[intact][5:] + make_lines(intact, 3)),
            "_20250101",
            hours=5,
        ),
        make_archive_row(intact, b"not a zip", "_20250202", hours=9),
        make_release(old_layout, full_text),
        make_archive_row(
            old_layout, make_zip({"other.txt": full_text}, zipfile.ZIP_BZIP2), "_2"
        ),
        make_archive_row(malformed, uncompressed_zip.replace(b"CRC", b"crc", 1)),
        make_archive_row(misaligned, make_zip({"a.txt": b"1\n", "b.txt": b"2\n"})),
        make_release(empty_release, b""),
        make_archive_row(crlf, make_zip({"a.txt": b"cut off\n"})[:-9]),
        make_release(no_bronze, no_bronze_text),
        make_release(
            no_final_newline, join_lines(lines_by_file[no_final_newline])[:-1]
        ),
        make_release(
            new_release,
            join_lines([*make_lines(new_release, 8), b"", b"a\rb"]) + b"last",
            "_007",
        ),
        make_archive_row((3, 2025, 2), None),
        make_archive_row((3, 2025, 3), make_zip({"a.txt.bak": b"x"})),
        make_release(no_layout, join_lines(make_lines(no_layout, 2))),
        make_release((6, 2024, 5), b"no such quarter\n"),
    ]
    manifests = [
        manifest(intact, join_lines(lines_by_file[intact]), nested={"linhas": 0}),
        manifest(old_layout, full_text),
        manifest(malformed, join_lines(lines_by_file[malformed][::-1])),
        manifest(misaligned, join_lines(lines_by_file[misaligned]), sha256=None),
        manifest(empty_release, b""),
        manifest(
            crlf,
            join_lines(lines_by_file[crlf]),
            linhas="5",
            load_timestamp="yesterday",
        ),
        manifest(no_bronze, no_bronze_text),
        manifest(no_final_newline, join_lines(lines_by_file[no_final_newline])[:-1]),
        with_file_key(no_layout, body='{"linhas": 3, "sha256": "ab'),
        with_file_key((4, 2023, 2), body=None),
    ]
    invalid_links = """<a HREF="MICRO_042024.zip"> <a href='MICRO_042024.zip'> <a href="MICRO_042024_.zip">"""
    pages = [
        page(
            1,
            2023,
            archive_name(old_layout, "_2"),
            archive_name(old_layout),
            archive_name(intact),
        ),
        page(
            1,
            2024,
            *[
                archive_name(intact, revision)
                for revision in ("", "_9", "_20250101", "", "_020250101")
            ],
            extra=invalid_links,
        ),
        page(1, 2025, archive_name(malformed)),
        page(
            1,
            "docs",
            "Dicionario_e_input.pdf",
            "Dicionario_e_input_b.zip",
            "Dicionario_e_input_a.zip",
        ),
        page(
            2,
            2024,
            archive_name(misaligned),
            archive_name(empty_release),
            archive_name((2, 2024, 4)),
        ),
        page(2, 2026, archive_name(no_layout)),
        page(
            3,
            2025,
            archive_name(new_release, "_007"),
            archive_name(new_release, "_0"),
            "MICRO_022025.zip",
            "MICRO_032025.zip",
        ),
        page(700, 2024, archive_name(no_final_newline)),
        page(700, "docs"),
        page(4, 2023) | {"html": None},
    ]
    return {
        "bronze": bronze,
        "archives": archives,
        "manifests": manifests,
        "listing_pages": pages,
    }


def _generate_log_tables(rng: random.Random) -> dict[str, list[dict]]:
    run_log, load_log = [], []
    for run_id in rng.sample(range(1000), 90):
        feed_id = rng.choice([1, 1, 2, 9])
        started_at = at(rng.choice([0, 1, 23.9, 743, 744, 745.5]))
        for stage in ("ingest", "preprocess", "transform")[: rng.randint(1, 3)]:
            seconds = rng.choice([None, -4, 0, 12.5, 12.5, 299.999999, 900])
            ended_at = (
                None if seconds is None else started_at + timedelta(seconds=seconds)
            )
            outcome = {
                "ended_at": ended_at,
                "succeeded": feed_id == 9 or rng.choice([True] * 6 + [False, None]),
            }
            run_log.append(
                {
                    "run_id": run_id,
                    "feed_id": feed_id,
                    "stage": stage,
                    "started_at": started_at,
                    **outcome,
                }
            )
        for year, quarter in rng.sample(
            [(2024, 4), (2025, 1), (2023, 2), (2025, 4)], rng.randint(0, 3)
        ):
            status = rng.choice(
                ["new", "unchanged", "replaced", "error", "error", "ERROR"]
            )
            metrics = {
                "line_count": rng.choice([None, 0, 70]),
                "seconds": rng.choice([None, 1.25]),
            }
            load_log.append(
                {
                    "run_id": run_id,
                    "year": year,
                    "quarter": quarter,
                    "status": status,
                    **metrics,
                }
            )
    return {"run_log": run_log + run_log[:30], "load_log": load_log + load_log[:30]}


def _generate_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    edge_case_scores = [
        None,
        math.nan,
        -0.1,
        1.5,
        -0.0,
        0.0,
        0.07,
        0.29,
        0.3,
        0.5,
        math.nextafter(0.5, 1),
        0.57,
        1.0,
    ]
    scores = [
        {
            "respondent_id": respondent_id,
            "model": model,
            "score": score,
            "scored_at": at(rng.choice([0, 1, 744, 745])),
        }
        for model in ("one", "two")
        for respondent_id in rng.sample(range(NUM_RESPONDENTS + 50), 500)
        for score in [
            rng.choice(edge_case_scores) if rng.random() < 0.6 else rng.random()
        ]
    ]
    terms = [
        ("intercept", None, 0.3),
        ("intercept", 4, -0.1),
        ("sex", 2, 0.4),
        ("sex", 2, 0.05),
        ("race", 9, 5.0),
    ]
    terms += [
        ("race", 1, -0.2),
        ("age", None, -0.01),
        ("age", 25, 0.7),
        ("sector", -3, 1.0),
        ("sector", 70_000, 2.0),
    ]
    terms += [
        ("education", None, -0.13),
        ("income_usual", None, 1.0),
        ("region", 3, 0.25),
    ]
    leaves = [
        ([], -0.11),
        ([("sex", None, 1, False)], 0.53),
        (
            [("age", 18, None, True), ("age", None, 40, True), ("race", 2, 4, False)],
            0.71,
        ),
        (
            [("race", None, 1, True), ("sector", 2, None, True), ("sex", 2, 2, True)],
            -0.97,
        ),
        ([("firm_size", 2, None, False), ("weekly_hours", 20, 40, True)], -0.61),
        ([("tenure", None, None, False), ("shoe_size", 1, 2, True)], 0.07),
        ([("education", 1, 1, True), ("shoe_size", None, None, False)], 9.0),
        ([("region", 3, 1, True)], 0.37),
    ]
    return {
        "model_scores": scores + scores[:80],
        "logistic_terms": [
            {
                "term_id": term_id,
                "variable": variable,
                "code": code,
                "coefficient": coefficient,
            }
            for term_id, (variable, code, coefficient) in enumerate(terms)
        ],
        "boosted_leaves": [
            {
                "leaf_id": leaf_id,
                "tree_no": leaf_id,
                "conditions": conditions,
                "leaf_value": value,
            }
            for leaf_id, (conditions, value) in enumerate(leaves)
        ],
    }


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table in a lake."""
    rng = random.Random(7)
    codes = {name: [1, 2] for name in CODED_VARIABLES if name != "tenure"}
    codes |= {
        "state": [11, 35, 41],
        "race": [1, 2, 3, 4, 5, 9],
        "region": [1, 3],
        "sector": [-3, 1, 12],
        "age": [0],
    }
    codebook = [
        {"variable": name, "code": code, "label": f"N\xba {code}"}
        for name in codes
        for code in codes[name]
    ]
    tables = {
        "respondents": _generate_respondents(rng),
        "layouts": make_layout_rows(),
        "codebook": codebook,
    }
    return (
        tables
        | _generate_file_tables(rng)
        | _generate_log_tables(rng)
        | _generate_model_tables(rng)
    )
