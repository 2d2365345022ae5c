"""Detect secrets in text with regex patterns and randomness tests, using only Spark SQL.

Keys are randomly generated, unlike words, identifiers and paths. Every long token except plain
numbers goes through the :mod:`~staffgauge.llm.randomness` tests. Tokens for which randomness is
rejected are ignored, and the rest are flagged. A corpus has billions of tokens, so the scan
controls the *false discovery rate*: the expected fraction of ignored tokens that are actually
random is at most about ``fdr``. Statistical power grows with token length, so each encoding and
length bucket has its own threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staffgauge.functions.expressions import (
    constant,
    let,
    literal,
    aliased_columns,
    record,
)
from staffgauge.llm.frames import temp_column_name
from staffgauge.llm.randomness import randomness_tests, combined_p_value
from staffgauge.llm.spans import match_spans, replace_spans

# Known secret formats: kind -> (regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
KINDS = (*SECRET_PATTERNS, RANDOM)

REDACTED = "[…]"

# P-values are rounded up to powers of 2 ** (-1 / 8) so that they fit in a small histogram.
_LEVELS_PER_BIT = 8


@dataclass(frozen=True)
class SecretScanConfig:
    """Minimum token length and false discovery rate for the randomness tests.

    The tests are less able to distinguish words from keys in shorter tokens. See the README for
    recall on keys and the false positive rate on words, by token length.
    """

    min_length: int = 16
    fdr: float = 0.05

    def __post_init__(self) -> None:
        if self.min_length < 4 or not 0 < self.fdr < 1:
            raise ValueError(
                "Tokens need 4 characters, and the rate must lie in (0, 1)"
            )

    @property
    def token(self) -> str:
        """Regex that matches a candidate token."""
        return f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{self.min_length},}}"


def find_secrets(
    documents: DataFrame,
    screening: SecretScanConfig = SecretScanConfig(),
    with_keywords: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column: an array of (``kind``, ``start``, ``end``) structs.

    Spans are sorted by start, then in ``KINDS`` order. Offsets are zero-based code point positions
    with exclusive ends. An assignment's span covers only its value, or, if ``with_keywords`` is
    set, the full match from the keyword to the end of the value. Spans of the same kind never
    overlap, but spans of different kinds may. The corpus is scanned twice, once for the thresholds
    and once for the spans, and only distinct tokens are shuffled.

    Texts are searched in full regardless of length, and null or empty texts have no secrets. All
    rows are preserved, including duplicates, as are all columns except an existing ``secrets``
    column. Empty input produces empty output.
    """
    return documents.withColumn(
        "secrets", expr(_secret_spans(documents, screening, with_keywords))
    )


def redact_secrets(
    documents: DataFrame,
    screening: SecretScanConfig = SecretScanConfig(),
    mark: str = REDACTED,
) -> DataFrame:
    """Replace each :func:`find_secrets` span in ``text`` with ``mark``.

    All rows are preserved, and null texts stay null.
    """
    spans_col = temp_column_name()
    spans_df = documents.withColumn(
        spans_col, expr(_secret_spans(documents, screening))
    )
    return spans_df.withColumn(
        "text", expr(replace_spans("text", spans_col, mark))
    ).drop(spans_col)


def compute_evidence_thresholds(
    documents: DataFrame, screening: SecretScanConfig = SecretScanConfig()
) -> dict[str, int]:
    """Return the minimum evidence level needed to reject randomness in each stratum.

    A stratum, such as ``base62:5``, combines an encoding with the log2 of the token length, so
    there are fewer than 350. Thresholds are computed over the distinct tokens of the corpus, so
    repeating a key cannot get it classified as non-random. Strata with no rejections are omitted.

    Uses the Benjamini-Hochberg threshold, relaxed in strata dominated by words for as long as the
    local false discovery rate stays within ``fdr`` (Soloff, Xiang and Fithian, 2024). The number
    of random tokens is estimated from the p-values above 0.5 (Storey, 2002).
    """
    pattern = screening.token
    fdr = f"{screening.fdr}D"
    tokens = documents.select(
        *aliased_columns(token=f"explode(regexp_extract_all(text, '{pattern}', 0))")
    )
    scores = (
        tokens.distinct().selectExpr(f"inline(array({_score_token('token')}))").dropna()
    )
    histogram = scores.groupBy("stratum", "level").agg(
        *aliased_columns(tokens="count(*)")
    )
    high_p_count = (
        f"sum(if(level < {_LEVELS_PER_BIT}, tokens, 0)) OVER (PARTITION BY stratum)"
    )
    ranked = histogram.selectExpr(
        "*",
        f"pow(2, -level / {_LEVELS_PER_BIT}) AS p",
        "sum(tokens) OVER (PARTITION BY stratum ORDER BY level DESC) AS rank",
        "sum(tokens) OVER (PARTITION BY stratum) AS tested",
        f"2 * (1 + {high_p_count}) AS random",
    )
    gain = f"rank - random * p / {fdr}"
    bh_level = f"min(level) FILTER (WHERE p <= {fdr} * rank / tested)"
    lfdr_level = (
        f"max_by(level, struct({gain}, level)) FILTER (WHERE p <= 0.5 AND {gain} > 0)"
    )
    thresholds = ranked.groupBy("stratum").agg(
        *aliased_columns(level=f"least({bh_level}, {lfdr_level})")
    )
    return dict(thresholds.dropna().collect())


def _score_token(token: str) -> str:
    """Build SQL for a token's ``stratum`` and ``level`` of evidence against randomness.

    The expression is null for tokens that are not tested.
    """
    score = record(
        stratum=f"concat(tests.encoding, ':', length(bin(length({token}))) - 1)",
        level=f"int(-log2(greatest({combined_p_value('tests')}, 1e-30)) * {_LEVELS_PER_BIT})",
    )
    nullable_score = let(
        "tests", randomness_tests(token), f"if(tests IS NULL, NULL, {score})"
    )
    return f"if({token} RLIKE '[A-Za-z]', {nullable_score}, NULL)"


def _secret_spans(
    documents: DataFrame, screening: SecretScanConfig, with_keywords: bool = False
) -> str:
    thresholds = compute_evidence_thresholds(documents, screening)
    threshold = (
        f"try_element_at({constant(thresholds, 'MAP<STRING, INT>')}, judged.stratum)"
    )
    is_random = f"judged IS NOT NULL AND coalesce(judged.level < {threshold}, true)"
    rules = [
        (
            match_spans("text", pattern, group, with_keywords),
            f"length(span.value) >= {min_length}",
        )
        for pattern, group, min_length in SECRET_PATTERNS.values()
    ]
    randomness_filter = let("judged", _score_token("span.value"), is_random)
    rules.append((match_spans("text", screening.token), randomness_filter))
    spans_by_kind = [
        f"transform(filter({spans}, span -> {predicate}), span -> "
        f"{record(start='span.start', place=str(kind_index), end='span.end', kind=literal(kind))})"
        for kind_index, (kind, (spans, predicate)) in enumerate(zip(KINDS, rules))
    ]
    secret = record(kind="span.kind", start="span.start", end="span.end")
    return (
        f"transform(sort_array(concat({', '.join(spans_by_kind)})), span -> {secret})"
    )
