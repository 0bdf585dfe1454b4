"""Tests for secret scanning. All credentials are synthetic, from a seeded random generator."""

import random
import re
import string

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, lit, rand, randn, when

from innledger.llm import queries, secret_scan
from innledger.llm.secret_examples import generate_synthetic_findings
from innledger.llm.secret_scan import SecretForest
from tests.llm.building import assert_runs_in_the_jvm, collect_by_id, documents, prose

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def random_string(alphabet: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark):
    return SecretForest.fit(generate_synthetic_findings(spark))


def test_distinguishes_secrets_from_false_positives(spark, forest):
    cases = []
    for seed in range(30):
        cases += [
            (True, f'my github_token: "{random_string(HEX, 40, seed)}"'),
            (True, f"aws_secret_access_key={random_string(BASE62 + '/+', 40, seed)}"),
            (True, f"log in with PASSWORD={random_string(BASE62, 14, seed)} today"),
            (True, f"I pasted ghp_{random_string(BASE62, 36, seed)} by mistake"),
            (False, f"fixed in commit {random_string(HEX, 40, seed)}."),
            (False, f'sha256: "{random_string(HEX, 64, seed)}"'),
        ]
    cases += [
        (False, "api_key = YOUR_API_KEY_GOES_HERE"),
        (False, "token: ${ACCESS_TOKEN}"),
        (False, "see AbstractSingletonProxyFactoryBean"),
        (False, "die Donaudampfschifffahrtsgesellschaft"),
        (False, "password=xxxxxxxxxxxxxxxx"),
    ]
    scanned_df = secret_scan.scan_secrets(
        documents(spark, [text for _, text in cases]), forest
    )
    assert_runs_in_the_jvm(scanned_df)
    results = collect_by_id(scanned_df)
    assert all(row.n_candidates for row in results.values())
    assert [
        case for n, case in enumerate(cases) if results[n].n_secrets != case[0]
    ] == []


def test_redacts_entire_value_after_credential_keyword(spark, forest):
    secret = random_string(HEX, 18, 2)
    suffix = random_string(BASE62, 6, 3)
    prefixes = [
        "password:  ",
        "password\t",
        "password => ",
        "run --password ",
        "PWD =         ",
    ]
    cases = [(f"{prefix}{{}} now", secret) for prefix in prefixes] + [
        ("password={}", "x7Qp2Z9")
    ]
    cases += [
        ('"password": "{}", "a": 1', f"{secret}{sep}{suffix}")
        for sep in (*",; '", '\\"')
    ]
    benign = [
        "the key is under the mat",
        "a password reset link",
        'input("password: ") or "x"',
    ]
    df = documents(
        spark, [template.format(value) for template, value in cases] + benign
    )
    redacted = [row.text for row in secret_scan.redact_secrets(df, forest).collect()]
    assert redacted == [template.format("[SECRET]") for template, _ in cases] + benign
    counts = [row.n_secrets for row in secret_scan.scan_secrets(df, forest).collect()]
    assert counts == [1] * len(cases) + [0] * len(benign)


def test_redaction_preserves_all_rows_and_columns(spark, forest):
    secret = random_string(HEX, 32, 1)
    long_text = prose(random.Random(14), 200_000)
    texts = [
        None,
        "",
        f"{long_text} 😀 token={secret}",
        f"secret='{secret}'\n" * 3000,
        "a" * 500_000,
    ]
    df = documents(spark, texts + [(None, f"token={secret}")] * 2)
    df = df.withColumn("source", lit(None).cast("string"))
    redacted_df = secret_scan.redact_secrets(df, forest, "source")
    assert redacted_df.columns == df.columns
    assert [row.asDict() for row in redacted_df.collect()] == [
        row.asDict() | {"text": row.text and row.text.replace(secret, "[SECRET]")}
        for row in df.collect()
    ]
    assert secret_scan.scan_secrets(documents(spark, []), forest).collect() == []


def test_forest_learns_benign_paths_from_reviewed_findings(spark, forest):
    def make_files_df(seeds):
        df = documents(
            spark, [f"token={random_string(HEX, 32, seed)}" for seed in seeds]
        )
        return df.withColumn(
            "file", expr("if(doc_id % 2 = 0, 'app/main.py', 'tests/a.py')")
        )

    findings_df = secret_scan.find_secrets(make_files_df(range(80)), forest, "file")
    label = when(col("doc_id") > 0, col("path").startswith("app"))
    retrained_forest = SecretForest.fit(
        findings_df.withColumn("is_secret", label), max_findings=60
    )
    results = collect_by_id(
        secret_scan.find_secrets(
            make_files_df(range(100, 110)), retrained_forest, "file"
        )
    )
    assert [results[n].is_secret for n in range(10)] == [True, False] * 5


def test_untrained_forest_flags_every_candidate(spark):
    untrained_forest = SecretForest.fit(generate_synthetic_findings(spark, 0))
    result = secret_scan.scan_secrets(
        documents(spark, ["é name=ordinary"]), untrained_forest
    ).first()
    assert result.spans == [(7, 15, 1.0)]


def test_tree_sql_matches_model_predictions(spark):
    train_df = spark.range(500).select(array(rand(1) * 1e-6, randn(2)).alias("x"))
    train_df = train_df.withColumn("label", expr("int(x[0] * 1e6 > abs(x[1]))"))
    train_df = train_df.withColumn("features", array_to_vector("x"))
    tree = DecisionTreeClassifier().fit(train_df)
    predictions_df = tree.transform(train_df).withColumn(
        "vote", expr(secret_scan.tree_sql(tree))
    )
    assert predictions_df.filter("vote != prediction").isEmpty()


def test_report_counts_match_known_credentials_in_corpus(spark, data_dir):
    secret_pattern = re.compile(
        'AKIA[A-Z0-9]{16}|(?i:password=[0-9a-f]{18}|token = "[0-9a-f]{40}")'
    )
    docs = queries.read_table(spark, data_dir, "documents").collect()
    expected = {row.doc_id: len(secret_pattern.findall(row.text)) for row in docs}
    report_df = queries.secrets_report(spark, data_dir).select("doc_id", "n_secrets")
    assert any(expected.values()) and dict(report_df.collect()) == expected
