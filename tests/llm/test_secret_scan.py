"""Secret scanner tests. All credentials are fake and generated deterministically."""

import hashlib
import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, rand

from peerlens.llm import queries
from peerlens.llm.forest import Forest
from peerlens.llm.secret_examples import generate_synthetic_findings
from peerlens.llm.secret_scan import fit_secret_scanner
from tests.llm.samples import make_documents, make_edge_case_documents
from tests.support.results import assert_same_rows, collect_sorted_values

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_secret_scanner(generate_synthetic_findings(spark))


def generate_labeled_cases(rng):
    """Return a mapping from (before, candidate, after) lines to whether the candidate is a secret."""

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    alphanumeric = string.ascii_letters + string.digits
    hexadecimal = "0123456789abcdef"
    key_block = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(alphanumeric, 64)}\n{random_string(alphanumeric, 64)}\n-----END RSA PRIVATE KEY-----"
    return {
        ('github_token = "', random_string(hexadecimal, 40), '"'): True,
        (
            "ein Wort ",
            "AKIA" + random_string(string.ascii_uppercase + "234567", 16),
            " und mehr",
        ): True,
        ("", "ghp_" + random_string(alphanumeric, 36), ", it said"): True,
        ("export STRIPE_SECRET=", random_string(alphanumeric, 32), ""): True,
        ("mysql://root:", random_string(alphanumeric, 14), "@db"): True,
        ("Authorization: Bearer ", "7" + random_string(alphanumeric, 40), ""): True,
        ("", key_block, ""): True,
        ("fixed in commit ", random_string(hexadecimal, 40), "."): False,
        ("sha256: ", random_string(hexadecimal, 64), ""): False,
        ('api_key = "', "your_api_key_goes_here", '"'): False,
        ("token: ", "x" * rng.randint(16, 40), ""): False,
        ("we extend ", "DefaultHttp2ConnectionFactory", " here"): False,
        ("Remember: ", "something", " else"): False,
    }


def test_detects_unseen_secrets_at_correct_offsets_without_flagging_lookalikes(
    spark, scanner
):
    rng = random.Random(11)
    cases = [case for _ in range(20) for case in generate_labeled_cases(rng).items()]
    text = "🙂 words " * 20_000 + "".join(f"\n{''.join(line)}" for line, _ in cases)
    findings = (
        scanner.find(make_documents(spark, [(1, text)] * 2)).orderBy("start").collect()
    )
    assert [text[row.start : row.start + row.length] for row in findings] == [
        line[1] for line, _ in cases
    ]
    assert (
        findings[0].candidate_sha256
        == hashlib.sha256(cases[0][0][1].encode()).hexdigest()
    )
    misclassified = [
        line
        for row, (line, is_secret) in zip(findings, cases)
        if row.is_secret != is_secret
    ]
    assert len(misclassified) <= 0.02 * len(cases), misclassified


def test_redaction_replaces_only_secrets_without_python_udfs_or_shuffles(
    spark, scanner, capsys
):
    cases = generate_labeled_cases(random.Random(12))
    redacted_df = scanner.redact(
        make_documents(spark, [(1, "\n".join(map("".join, cases)))])
    )
    expected = [
        before + ("[SECRET]" if is_secret else value) + after
        for (before, value, after), is_secret in cases.items()
    ]
    assert collect_sorted_values(redacted_df, "text") == ["\n".join(expected)]
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_learns_path_features_from_custom_findings(spark):
    value = hashlib.sha256(b"made up").hexdigest()
    labelled_rows = [
        (value, "key=", None, path, path == ".env")
        for path in (".env", "tests/data.py")
    ] * 20
    findings_df = spark.createDataFrame(
        [*labelled_rows, (None, None, None, None, True), (value, "", "", "", None)],
        FINDING_SCHEMA,
    )
    documents_df = make_documents(
        spark,
        [(1, f"key={value}", "app/.env"), (2, f"key={value}", "app/tests/x.py")],
        "file",
    )
    result_df = fit_secret_scanner(findings_df).find(documents_df, "file")
    assert collect_sorted_values(result_df, "doc_id", "is_secret") == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted_values(
        fit_secret_scanner(findings_df.limit(0)).find(documents_df), "is_secret"
    ) == [True, True]


def test_sql_forest_scores_match_fitted_tree_votes(spark):
    df = spark.range(300).select(array(rand(1), rand(2) * 1e-6 - 5e-7).alias("point"))
    label = expr("int(point[0] < point[1] * 2e6)")
    df = df.withColumns({"features": array_to_vector(col("point")), "label": label})
    model = RandomForestClassifier(numTrees=3, seed=1).fit(df)
    scored_df = df.withColumn("points", array("point")).select(
        "features", Forest.of(model).scores("points")[0]
    )
    trees = model.trees
    assert all(
        score == sum(tree.predict(point) for tree in trees) / 3
        for point, score in scored_df.take(40)
    )


def test_handles_edge_case_rows(spark, scanner):
    assert_same_rows(
        scanner.redact(make_edge_case_documents(spark), "source"),
        make_edge_case_documents(spark),
    )
    assert (
        scanner.find(make_edge_case_documents(spark), "path").isEmpty()
        and scanner.find(make_documents(spark, [])).isEmpty()
    )


def test_detects_all_token_assignments_in_corpus(spark, given_dir, corpus):
    expected = {
        (doc_id, match.start(1))
        for doc_id, text in corpus.sql("SELECT doc_id, text FROM documents").fetchall()
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', text or "")
    }
    assert expected == set(
        collect_sorted_values(
            queries.secret_scan(spark, given_dir).where("is_secret"), "doc_id", "start"
        )
    )
