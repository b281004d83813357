"""Secret detection using regex patterns and proximity matching of multi-part credentials.

Three high-confidence base patterns are reported wherever they match. The others match weak parts that
are harmless alone, such as a username, a short password or an endpoint. A weak part is reported only if
a complementary part is within ``reach`` characters in the same scope (a paragraph or config file section).
A secret pairs with an identifier or an endpoint; identifiers and endpoints do not pair with each other.

Everything runs as column expressions. Only offsets are shuffled, never text.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framecast.llm.corpus import DOC_KEY_COL, select_key_and_text
from framecast.llm.spans import collect_document_spans
from framecast.sources.scratch import materialize

_ASSIGN_OP_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGN_OP_PATTERN}([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY_ID_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_TOKEN_PATTERN = "[0-9a-f]{16,}"
OPAQUE_TOKEN_PATTERN = "[A-Za-z0-9+/]{32,}"
PASSPHRASE_PATTERN = rf"""(?i)(?:pwd|passphrase|(?:access|account|secret)_?key){_ASSIGN_OP_PATTERN}[^\s"';,]{{4,}}"""
ACCOUNT_PATTERN = rf"(?i)(?:user(?:name)?|login|(?:user|client|app)_?id|account_?(?:sid|id|name)){_ASSIGN_OP_PATTERN}[\w@.-]{{2,}}"
ENDPOINT_PATTERN = rf"""(?i)(?:\b[a-z][a-z0-9+]{{1,15}}://|(?:host(?:name)?|server|endpoint){_ASSIGN_OP_PATTERN})[^\s"'<>;,]{{2,}}"""
SCOPE_DELIMITER_PATTERN = r"\n(?=[\x20\t\r]*\n|\[[\w .-]+\]\r?\n|---)"

MIN_SECRET_CHARS = 12
MIN_WEAK_SECRET_CHARS = 4

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "short_secret", "passphrase", "opaque", "account", "endpoint")
SECRET_KINDS = ("assign", "hex", "short_secret", "passphrase", "opaque")


def _classify_assignment(match: Column) -> Column:
    value_length = F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
    return F.when(value_length >= MIN_SECRET_CHARS, "assign").when(
        value_length >= MIN_WEAK_SECRET_CHARS, "short_secret"
    )


def _classify_opaque_token(match: Column) -> Column:
    return F.when(
        match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]"), "opaque"
    )


# Maps each pattern to a kind, or to a classifier function that returns null for rejected matches.
PATTERN_TO_KIND: dict[str, str | Callable[[Column], Column]] = {
    ASSIGNMENT_PATTERN: _classify_assignment,
    ACCESS_KEY_ID_PATTERN: "access",
    HEX_TOKEN_PATTERN: "hex",
    OPAQUE_TOKEN_PATTERN: _classify_opaque_token,
    PASSPHRASE_PATTERN: "passphrase",
    ACCOUNT_PATTERN: "account",
    ENDPOINT_PATTERN: "endpoint",
    SCOPE_DELIMITER_PATTERN: "break",
}
# Texts matching none of these can be skipped: they have no base span and no secret to pair with a weak part.
PREFILTER_PATTERNS = (
    ASSIGNMENT_PATTERN,
    ACCESS_KEY_ID_PATTERN,
    HEX_TOKEN_PATTERN,
    OPAQUE_TOKEN_PATTERN,
    PASSPHRASE_PATTERN,
)


def _extract_matches(
    pattern_id: int, pattern: str, kind: str | Callable[[Column], Column]
) -> Column:
    """Return each match's kind, length and gap since the previous match, from which offsets are computed."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        match_kind = kind(match) if callable(kind) else F.when(match.isNotNull(), kind)
        return F.struct(
            F.lit(pattern_id).alias("scan"),
            match_kind.alias("kind"),
            F.length(gap).alias("gap"),
            F.length(match).alias("size"),
        )

    return F.zip_with(
        F.regexp_extract_all("text", F.lit(pattern), 0),
        F.split("text", pattern),
        build_match_struct,
    )


def find_credential_parts(docs: DataFrame) -> DataFrame:
    """Find each document's distinct candidate parts, returning key, ``scope``, ``kind``, ``start`` and ``end``."""
    candidate_docs = select_key_and_text(docs).filter(
        reduce(
            operator.or_,
            [F.col("text").rlike(pattern) for pattern in PREFILTER_PATTERNS],
        )
    )
    matches = F.concat(
        *[
            _extract_matches(pattern_id, *entry)
            for pattern_id, entry in enumerate(PATTERN_TO_KIND.items())
        ]
    )
    exploded = candidate_docs.select(
        DOC_KEY_COL, F.posexplode_outer(matches).alias("place", "match")
    ).select(DOC_KEY_COL, "place", "match.*")
    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy(DOC_KEY_COL, "scan").orderBy("place")
    )
    scope = F.count_if(F.col("kind") == "break").over(
        Window.partitionBy(DOC_KEY_COL).orderBy("start")
    )
    return (
        exploded.distinct()
        .repartition(DOC_KEY_COL)
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("size"))
        .select(DOC_KEY_COL, scope.alias("scope"), "kind", "start", "end")
        .filter(F.col("kind").isin(*KINDS))
    )


def link_credential_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Pair each ``secret`` with every ``partner`` in the same scope that is at most ``reach`` characters away.

    The range join is implemented as an equi-join on bins of ``reach`` characters. Each bin holds a bounded
    number of parts, so the pair count grows linearly with text length even for a long list of credentials.
    Overlapping parts match the same text and are not paired.
    """

    def to_bin(position: Column) -> Column:
        return F.floor(position / reach)

    def explode_bins(span_col: str, df: DataFrame, margin: int) -> DataFrame:
        bins = F.sequence(
            to_bin(F.col("start") - margin), to_bin(F.col("end") + margin)
        )
        span = F.struct("kind", "start", "end")
        return df.select(
            DOC_KEY_COL, "scope", F.explode(bins).alias("stretch"), span.alias(span_col)
        )

    is_secret = F.col("kind").isin(*SECRET_KINDS)
    secrets = explode_bins("secret", parts.filter(is_secret), reach)
    partners = explode_bins("partner", parts.filter(~is_secret), 0)
    distance = F.greatest("secret.start", "partner.start") - F.least(
        "secret.end", "partner.end"
    )
    first_shared_bin = to_bin(
        F.greatest(F.col("secret.start") - reach, "partner.start")
    )
    return (
        secrets.join(partners, [DOC_KEY_COL, "scope", "stretch"])
        .filter(distance.between(0, reach) & (F.col("stretch") == first_shared_bin))
        .select(DOC_KEY_COL, "scope", "secret", "partner")
    )


def scan_secrets(docs: DataFrame, *, reach: int = 200) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``spans``, covering all base matches and any paired weak parts.

    Texts with no findings, including null or empty texts, get an empty list. Spans with the same start
    offset follow the order of ``KINDS``. Use ``redaction.redact`` to redact them.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    parts = materialize(find_credential_parts(docs))
    is_base = F.col("kind").isin(*BASE_KINDS)
    linked = link_credential_parts(parts, reach).select(
        DOC_KEY_COL, F.inline(F.array("secret", "partner"))
    )
    findings = (
        parts.drop("scope")
        .filter(is_base)
        .unionByName(linked.filter(~is_base).distinct())
    )
    return collect_document_spans(docs, findings.withColumn("is_base", is_base), KINDS)
