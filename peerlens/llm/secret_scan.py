"""Secret scanning: a broad regex extracts candidates, and a random forest filters out false positives.

Everything runs as SQL expressions on the whole text, so redacting a corpus needs no shuffle and no Python worker.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from peerlens.frames import with_columns_no_pushdown
from peerlens.llm.forest import Forest, fit_forest
from peerlens.llm.secret_features import CANDIDATE, DICTIONARY, candidate_features

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret when the fraction of trees voting for it is at least ``threshold``."""

    forest: Forest
    dictionary: Sequence[str] = DICTIONARY
    threshold: float = 0.5

    def find(self, documents: DataFrame, path_column: str | None = None) -> DataFrame:
        """Return each candidate's ``doc_id``, ``start``, ``length``, ``candidate_sha256``, ``score`` and ``is_secret``.

        Positions are zero-based code point offsets. The candidate text is omitted to avoid leaking secrets.
        A null or empty text has no candidates, and a null path is treated as empty. Rows with a null id are also
        scanned, and duplicate rows are reported once.
        """
        scanned = self._scan(
            documents.select("doc_id", "text", _path(path_column))
        ).filter(size("candidates") > 0)
        spans = arrays_zip(
            col("candidates").alias("value"), col("gaps").alias("gap"), col("scores")
        )
        findings = scanned.select(
            "doc_id",
            xxhash64("text", "path").alias("version"),
            posexplode(spans).alias("number", "span"),
        )
        findings = findings.filter("span.value IS NOT NULL").select(
            "doc_id",
            "version",
            "number",
            length("span.gap").alias("gap"),
            length("span.value").cast("long").alias("length"),
            sha2("span.value", 256).alias("candidate_sha256"),
            col("span.scores").alias("score"),
        )
        end = F.sum(col("gap") + col("length")).over(
            Window.partitionBy("doc_id", "version").orderBy("number")
        )
        return findings.distinct().select(
            "doc_id",
            (end - col("length")).alias("start"),
            "length",
            "candidate_sha256",
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )

    def redact(
        self,
        documents: DataFrame,
        path_column: str | None = None,
        placeholder: str = PLACEHOLDER,
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``placeholder``, keeping all rows and columns. Null text stays null."""
        replacements = zip_with(
            "candidates",
            "scores",
            lambda value, score: when(score >= self.threshold, placeholder).otherwise(
                value
            ),
        )
        redacted = array_join(
            zip_with(
                "gaps", replacements, lambda gap, value: concat_ws("", gap, value)
            ),
            "",
        )
        # Give the input columns positional aliases to avoid name collisions with the scan's columns.
        aliases = {
            f"column_{index}": name for index, name in enumerate(documents.columns)
        }
        scanned = self._scan(
            documents.select("*", "text", _path(path_column)).toDF(
                *aliases, "text", "path"
            )
        )
        columns = [
            coalesce(redacted, "text") if name == "text" else alias
            for alias, name in aliases.items()
        ]
        return scanned.select(columns).toDF(*documents.columns)

    def _scan(self, df: DataFrame) -> DataFrame:
        """Add the ``candidates`` in ``text`` and, if it has any, their ``scores`` and the ``gaps`` around them."""
        df = with_columns_no_pushdown(
            df, {"candidates": regexp_extract_all("text", lit(CANDIDATE), 0)}
        )
        candidate_count = size("candidates")
        df = with_columns_no_pushdown(
            df, {"gaps": when(candidate_count > 0, split("text", CANDIDATE))}
        )
        with_context = arrays_zip(
            col("candidates").alias("value"),
            F.slice("gaps", 1, candidate_count).alias("before"),
            F.slice("gaps", 2, candidate_count).alias("after"),
        )
        features = transform(
            with_context,
            lambda x: candidate_features(
                x.value, x.before, x.after, col("path"), self.dictionary
            ),
        )
        return with_columns_no_pushdown(df, {"scores": self.forest.scores(features)})


def fit_secret_scanner(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 15,
    depth: int = 9,
    max_findings: int = 200_000,
) -> SecretScanner:
    """Train on labelled findings: ``candidate``, the text ``before`` and ``after`` it, ``path`` and ``is_secret``.

    At most ``max_findings`` rows are used, sampled by content hash. Rows without a candidate or a label are ignored.
    With no training examples, the scanner classifies every candidate as a secret.
    """
    input_columns = [col(name) for name in ("candidate", "before", "after", "path")]
    examples = findings.filter("candidate != '' AND is_secret IS NOT NULL").select(
        xxhash64(*input_columns).alias("draw"),
        candidate_features(*input_columns, dictionary).alias("features"),
        col("is_secret").cast("int").alias("label"),
    )
    return SecretScanner(
        fit_forest(examples, trees=trees, depth=depth, max_examples=max_findings),
        dictionary,
    )


def _path(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string").alias("path")
