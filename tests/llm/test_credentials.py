"""Tests for secret detection and redaction. All credentials are fake test data."""

import hashlib
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strongroom.llm import queries
from strongroom.llm.credentials import find_secrets, redact_secrets
from strongroom.llm.guesses import BRUTE_FORCE_COST, JOIN_COST, GuessModel
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose

HEX_SECRET = "9f2c4e1ab7d08365f1c9e2b4a6d73058"
ACCESS_KEY = "AKIAQ7X2M9ZK4T1B"
MODEL = GuessModel()


def collect_secrets(spark, texts):
    rows = collect_sorted(find_secrets(documents(spark, texts)))
    return [
        [(secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets]
        for row in rows
    ]


@pytest.mark.parametrize(
    "password, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("dragon14.03.1987", ["word", "date"]),
        ("x7#x7#x7#", ["repeat"]),
        ("zxcvbnm", ["keyboard_walk"]),
        ("monkeyQ8v$klmnopq", ["word", "brute_force", "sequence"]),
        ("", []),
    ],
)
def test_segments_passwords_into_patterns(password, patterns):
    assert [segment.pattern for segment in MODEL.segment(password)] == patterns


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["pass", "word", "1999", "12", "qwe", "aa", "Z", "7!", "key", "é"]
        ),
        min_size=1,
        max_size=7,
    )
)
def test_cost_is_minimum_over_all_segmentations(parts):
    password = "".join(parts)
    matches = list(MODEL.matches(password))

    @cache
    def min_cost(start):
        candidates = [
            (end, BRUTE_FORCE_COST * (end - start))
            for end in range(start + 1, len(password) + 1)
        ]
        candidates += [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        return min(
            (cost + JOIN_COST + min_cost(end) for end, cost in candidates),
            default=-JOIN_COST,
        )

    assert MODEL.cost(password) == pytest.approx(min_cost(0))


def test_known_secret_patterns_handle_boundary_cases(spark):
    cases = {
        f'🙂 TOKEN" : "{HEX_SECRET}"': [("assign", HEX_SECRET), ("hex", HEX_SECRET)],
        "ApiKey=password": [("assign", "password")],
        "secret=aaaaaaa": [],
        "secret=token: aaaaaaaa": [],
        "to\u212aen=aaaaaaaa": [],
        f"x{ACCESS_KEY}x {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        f"{HEX_SECRET[:-1]} {HEX_SECRET.upper()} z{HEX_SECRET}0": [
            ("hex", HEX_SECRET + "0")
        ],
    }
    assert collect_secrets(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_guess_cost_distinguishes_credentials_from_placeholders(spark):
    cases = {
        "db_pwd: k9#Vq2!xLp7": [("credential", "k9#Vq2!xLp7")],
        "postgres://app:Zr8$kq2Lm@db/main": [("credential", "Zr8$kq2Lm")],
        "My password is j4Xq8v2LmP.": [("credential", "j4Xq8v2LmP")],
        "password='k9Vq2xLp!7 w'": [
            ("assign", "k9Vq2xLp"),
            ("credential", "k9Vq2xLp!7 w"),
        ],
        "pwd: changeme pwd=xxxxxxxxxxxx pwd=qwertyuiop pwd=${DB_PASS_7Q} The password is incorrect.": [],
    }
    assert collect_secrets(spark, list(cases)) == list(cases.values())


def test_handles_very_long_texts_and_values(spark):
    value = hashlib.shake_128().hexdigest(30_000)
    texts = [f"{generate_prose(1, 300_000)} {ACCESS_KEY}", value, "f" * 100_000]
    assert collect_secrets(spark, texts) == [
        [("access", ACCESS_KEY)],
        [("hex", value)],
        [("hex", texts[2])],
    ]


def test_redaction_removes_all_secrets_and_preserves_other_columns(spark):
    docs = documents(
        spark, [f"é token={HEX_SECRET}, {ACCESS_KEY}."] * 2 + [None, "plain"]
    ).withColumn("secrets", F.lit(1))
    redacted_df = redact_secrets(docs.withColumn("kind", F.lit("mine")))
    expected_texts = ["é token=[REDACTED], [REDACTED]."] * 2 + [None, "plain"]
    assert [
        (row.text, row.kind, row.secrets)
        for row in collect_sorted(find_secrets(redacted_df))
    ] == [(t, "mine", []) for t in expected_texts]


def test_query_lists_and_hashes_secret_spans(spark, tmp_path):
    documents(spark, [f"é token={HEX_SECRET} pwd=k9#Vq2!xLp7"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base = "assign:2:40,hex:8:40"
    row = queries.secret_spans(spark, str(tmp_path)).first()
    assert row[:6] == (
        0,
        1,
        0,
        1,
        hashlib.sha256(base.encode()).hexdigest(),
        f"{base},credential:45:56",
    )


def test_query_starts_assignment_span_at_key_name(spark, tmp_path):
    cases = {
        f'🙂 TOKEN" : "{HEX_SECRET}"': (1, 0, 1, "assign:2:44,hex:12:44", ""),
        f"my_api_key={ACCESS_KEY} passwd:aaaaaaaa": (
            2,
            1,
            0,
            "assign:3:27,access:11:27,assign:28:43",
            "",
        ),
        f"{HEX_SECRET}apikey=aaaaaaaa": (1, 0, 1, "hex:0:33,assign:32:47", ""),
        "pwd=token=k9Vq2xLp": (1, 0, 0, "assign:4:18", ",credential:4:18"),
        "password = aaaaaaa": (0, 0, 0, "", ""),
        None: (0, 0, 0, "", ""),
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[1:6] for row in collect_sorted(queries.secret_spans(spark, str(tmp_path)))
    ] == [
        (*counts, hashlib.sha256(base.encode()).hexdigest(), base + extra)
        for *counts, base, extra in cases.values()
    ]
