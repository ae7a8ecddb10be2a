"""Detect credentials and classify them as live or example values by corpus frequency.

Regex patterns find candidate secrets. For each candidate's hash, the scan counts distinct
repositories and owners across the corpus: a value found under many unrelated owners was copied from
documentation, while one found under a single owner is probably in use. These counts also let the
scan report bare random strings, which a regex alone cannot distinguish from well-known constants.

Implemented entirely with Spark SQL expressions. Candidates are never stored or returned in
plaintext.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    format_string,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from airlens.operators.relational import join_null_safe, lookup_join, broadcast_if_small
from airlens.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of secret.

    Capture group ``group`` holds the secret and must end the match. Values shorter than
    ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Detectors whose findings are always reported, in priority order for breaking ties between spans.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Matches any other long token. Reported only if it looks random and is not a widely copied example.
OPAQUE_TOKEN_DETECTOR = Detector(
    "opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
)
_DETECTORS = (*BASE_DETECTORS, OPAQUE_TOKEN_DETECTOR)

# Common placeholders used instead of a real secret.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|^(.)\1*+$"
)

_ROW_KEY = ["id", "text_hash"]
_POSITION_COLUMNS = ["match_start", "start", "end", "start_byte", "end_byte"]


@dataclass(frozen=True)
class SecretScan:
    """The result of ``scan_secrets``.

    ``findings`` has one row per secret occurrence, with these columns:

    - ``id``, ``text_hash``: the key of the input row.
    - ``kind``: the detector that matched.
    - ``start``, ``end``: code point offsets (zero-based, end exclusive).
    - ``start_byte``, ``end_byte``: the same span as UTF-8 byte offsets.
    - ``match_start``: the start of the full match, which for an assignment is its keyword.
    - ``secret_sha256``: the hash of the secret.
    - ``n_repositories``, ``n_owners``: the number of repositories and owners it appears under.
    - ``verdict``: its classification.
    """

    findings: DataFrame
    _rows: DataFrame
    _text_col: str

    def annotated(self) -> DataFrame:
        """Return all input rows with a ``secrets`` array of spans and their verdicts.

        Spans are sorted by start offset, then by detector priority.
        """
        span = struct("start", "priority", "kind", "end", "verdict", "match_start")
        spans_df = self.findings.groupBy(*_ROW_KEY).agg(
            sort_array(collect_list(span)).alias("spans")
        )
        secrets = transform("spans", lambda x: x.dropFields("priority"))
        return self._with_field(spans_df, "secrets", coalesce(secrets, array()))

    def redacted(self, keep: Collection[str] = ()) -> DataFrame:
        """Return all input rows with each secret replaced by a verdict marker such as ``[LIVE]``.

        Secrets whose verdict is in ``keep``, such as ``example``, are not redacted. Overlapping
        spans share one marker. Null texts and texts without secrets are unchanged.
        """
        preceding_window = _position_window().rowsBetween(Window.unboundedPreceding, -1)
        redactions = sort_array(collect_list(struct("start_byte", "resume", "verdict")))
        redactions_df = (
            self.findings.filter(~col("verdict").isin(list(keep)))
            .withColumn(
                "resume", coalesce(F.max("end_byte").over(preceding_window), lit(0))
            )
            .groupBy(*_ROW_KEY)
            .agg(redactions.alias("cuts"), F.max("end_byte").alias("last_end"))
        )

        def redact(text_bytes: Column) -> Column:
            def build_segment(span: Column) -> Column:
                n_bytes = span["start_byte"] - span["resume"]
                prefix = substr(text_bytes, span["resume"] + 1, n_bytes).cast("string")
                marker = format_string("[%s]", upper(span["verdict"]))
                return when(n_bytes >= 0, concat(prefix, marker))

            head = array_join(transform("cuts", build_segment), "")
            return concat(head, substr(text_bytes, col("last_end") + 1).cast("string"))

        # Slicing a string scans it from the start, and a column reference is re-read for each span.
        # Binding the bytes to a lambda variable avoids both, so redaction takes linear time even
        # for texts with many secrets.
        text = col("row")[self._text_col]
        wrapped_bytes = array(make_valid_utf8(text).cast("binary"))
        redacted_text = when(col("cuts").isNull(), text).otherwise(
            transform(wrapped_bytes, redact)[0]
        )
        return self._with_field(redactions_df, self._text_col, redacted_text)

    def _with_field(self, spans_df: DataFrame, name: str, value: Column) -> DataFrame:
        lookup_df = broadcast_if_small(spans_df, self.findings.count())
        joined_df = join_null_safe(self._rows, lookup_df, _ROW_KEY, "left")
        return joined_df.select(col("row").withField(name, value).alias("row")).select(
            "row.*"
        )


def scan_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> SecretScan:
    """Scan the full text of each document and assign each secret the first verdict that applies.

    - ``example``: appears under at least ``example_owners`` owners and ``example_repositories``
      repositories.
    - ``placeholder``: matches a common placeholder pattern.
    - ``live``: appears under a single owner, in any number of repositories.
    - ``shared``: appears under multiple owners, for example after a fork.

    Null and empty texts have no findings. A null id, owner or repository is treated as a regular
    value. Duplicate rows all receive their spans but do not inflate the counts. Other columns pass
    through regardless of name, except that ``annotated`` overwrites ``secrets``. Empty input gives
    empty output. Invalid UTF-8 bytes are read as U+FFFD.
    """
    keyed_df = docs.select(
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
        struct("*").alias("row"),
    )
    row = col("row")
    texts_df = keyed_df.select(
        *_ROW_KEY,
        row[owner_col].cast("string").alias("owner"),
        row[repository_col].cast("string").alias("repository"),
        make_valid_utf8(row[text_col]).alias("text"),
    )
    matches_df = materialize(_find_matches(texts_df))
    secret_counts_df = (
        matches_df.filter("is_candidate")
        .groupBy("secret_sha256", "owner")
        .agg(count_distinct(struct("repository")).alias("n_repositories"))
        .groupBy("secret_sha256")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            count("*").alias("n_owners"),
        )
    )
    is_widespread = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_widespread, "example")
        .when(col("is_placeholder"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    findings_df = (
        lookup_join(
            _find_candidate_spans(matches_df), secret_counts_df, ["secret_sha256"]
        )
        .withColumn("verdict", verdict)
        .filter(
            (col("kind") != OPAQUE_TOKEN_DETECTOR.kind)
            | col("verdict").isin("live", "shared")
        )
        .drop("is_placeholder")
    )
    return SecretScan(materialize(findings_df), keyed_df, text_col)


def _find_matches(texts_df: DataFrame) -> DataFrame:
    """Return one row per detector match.

    ``advance`` is the distance from the end of the detector's previous match to the end of this one.
    """
    extracted_df = texts_df.withColumns(
        {
            detector.kind: regexp_extract_all("text", lit(detector.pattern), 0)
            for detector in _DETECTORS
        }
    )
    value = col("value")
    is_plausible = (col("kind") != OPAQUE_TOKEN_DETECTOR.kind) | _looks_random(value)
    return (
        extracted_df.select(
            *_ROW_KEY,
            "owner",
            "repository",
            inline(concat(*map(_extract_detector_matches, _DETECTORS))),
        )
        .withColumns(
            {
                "length": length(value),
                "n_bytes": octet_length(value),
                "secret_sha256": sha2(value, 256),
                "is_candidate": (length(value) >= col("min_length")) & is_plausible,
                "is_placeholder": value.rlike(_PLACEHOLDER),
            }
        )
        .drop("value", "min_length")
    )


def _extract_detector_matches(detector: Detector) -> Column:
    def to_match_struct(pair: Column, ordinal: Column) -> Column:
        match = pair[detector.kind]
        return struct(
            lit(detector.kind).alias("kind"),
            lit(_DETECTORS.index(detector)).alias("priority"),
            lit(detector.min_length).alias("min_length"),
            ordinal.alias("ordinal"),
            length(match).alias("match_length"),
            (length(pair["gap"]) + length(match)).alias("advance"),
            (octet_length(pair["gap"]) + octet_length(match)).alias("advance_bytes"),
            regexp_extract(match, detector.pattern, detector.group).alias("value"),
        )

    # Matches are rare, so only rescan texts that have one to find the gaps between matches.
    n_matches = size(detector.kind)
    text_to_split = when(n_matches > 0, col("text")).otherwise("")
    gaps = F.slice(
        split(text_to_split, detector.pattern), 1, greatest(n_matches, lit(0))
    )
    return coalesce(
        transform(arrays_zip(detector.kind, gaps.alias("gap")), to_match_struct),
        array(),
    )


def _looks_random(value: Column) -> Column:
    """Check for mixed case, digits, and more character class transitions than identifiers have."""
    n_transitions = regexp_count(
        value, lit(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
    )
    is_mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return is_mixed & (4 * n_transitions >= length(value))


def _find_candidate_spans(matches_df: DataFrame) -> DataFrame:
    """Compute candidate offsets, dropping opaque tokens contained in a base detector's span."""
    cumulative_window = Window.partitionBy(*_ROW_KEY, "kind").orderBy("ordinal")
    is_base = col("kind") != OPAQUE_TOKEN_DETECTOR.kind
    max_base_end = F.max(when(is_base, col("end")).otherwise(0)).over(
        _position_window()
    )
    return (
        matches_df.drop("owner", "repository")
        .distinct()
        .repartition(*_ROW_KEY)
        .withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
        .withColumn(
            "end_byte", F.sum("advance_bytes").over(cumulative_window).cast("int")
        )
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("start_byte", col("end_byte") - col("n_bytes"))
        .filter("is_candidate")
        .withColumn("base_reach", max_base_end)
        .filter(is_base | (col("end") > col("base_reach")))
        .select(
            *_ROW_KEY,
            "kind",
            "priority",
            *_POSITION_COLUMNS,
            "secret_sha256",
            "is_placeholder",
        )
    )


def _position_window():
    return Window.partitionBy(*_ROW_KEY).orderBy("start", "priority")
