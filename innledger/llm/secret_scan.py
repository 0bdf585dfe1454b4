"""Credential detection in pure Spark SQL, with a random forest to filter false positives.

Two high-recall regexes generate candidates. The forest scores each on its length, character-class
transitions, dictionary-word coverage, document path and surrounding words. The trees are trained
with MLlib and then evaluated as a single SQL expression without a shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from innledger.llm.expressions import (
    let,
    find_regex_matches,
    replace_spans,
    prefix_scan,
    text_or_empty,
)
from innledger.scratch import materialize_with_count

# Matches an assigned value of 8+ characters, or any run of 20+ base64 or base64url characters.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])"
    r"""(?:(?<=[=:] ?["'`]?)(?!//)[^\s"'`,;]{8,}+|[A-Za-z0-9+/_-]{20,}+={0,2})"""
)
CONTEXT_CHARACTERS = 48
REDACTION_PLACEHOLDER = "[SECRET]"

# Key prefixes of some well-known issuers.
ISSUER_PREFIXES = (
    "AKIA|ASIA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|npm_|[rs]k_live_|sk-|xox[abps]-"
)
# Words that are common in placeholders and identifiers, and rare in random strings.
DICTIONARY = (
    "access account admin api application auth base build cache change class client code config"
    " connection content controller create data default demo dummy enter env environ error example"
    " factory false field file format from get goes handler here host http index insert int item"
    " key length list local manager message model name none null number object option password"
    " path placeholder private public redacted replace request required response sample secret"
    " server service session set settings string test the this time todo token true type undefined"
    " update url user value version with xxx your"
).split()
# Keywords that precede a credential, and keywords that precede a non-secret random string.
SECRET_WORDS = "key|token|secret|passw(?:or)?d|passphrase|pwd|credentials?|auth|bearer"
NON_SECRET_WORDS = (
    "sha[0-9]*|md5|hash|checksum|digest|commit|revision|integrity|etag|uuid|[^a-z]id"
)
# Path patterns where credentials are usually fake, and where they are usually real.
SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme|[.]md$|lock"
SETTINGS_PATHS = "[.]env|config|settings|secret|credential|deploy|prod"

# Matches a value of any length after a credential keyword and a short separator. Quoted values end
# at the closing quote. Single-character separators have their own branch to stay fast on prose.
SIGNS, MAX_SEPARATOR = r"""\s=:>,(\]"'`""", 16
KEYWORD_PREFIXED_PATTERN = (
    rf"(?<=[{SIGNS}])(?i:(?<=(?:{SECRET_WORDS})[{SIGNS}])"
    rf"|(?<=[{SIGNS}-]{{2}})(?<=(?:{SECRET_WORDS})[{SIGNS}-]{{2,{MAX_SEPARATOR}}}))"
    r"""(?:(?<=[\s=:>,(](["'`]))(?![),;]*+\s)(?s:(?!\1)[^\\]|\\.)++(?=\1)"""
    rf"""|(?![{SIGNS}]|->)[^\s"'`,;]++)"""
)


def _extract_features(finding: Column, path: Column) -> Column:
    value = finding["value"]
    before = lower(finding["before"])
    after = lower(finding["after"])
    length = greatest(F.length(value), lit(1))
    word_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_density(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = [
        length,
        match_density("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        match_density("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_density("(?i)[aeiou][b-df-hj-np-tv-z]"),
        match_density(r"(.)(?=\1)"),
        match_density("[^A-Za-z0-9]"),
        1 - F.length(regexp_replace(value, f"(?i){word_pattern}", "")) / length,
        value.rlike(f"^(?:{ISSUER_PREFIXES})"),
        before.rlike(rf"(?:{SECRET_WORDS})\W{{1,{MAX_SEPARATOR}}}\z|://\w+:\z"),
        before.rlike(rf"(?:{NON_SECRET_WORDS})\W{{1,6}}\z"),
        before.rlike(r"[=:]\W{0,2}\z"),
        after.rlike(r"^\W*(?:example|placeholder|replace|dummy)"),
        lower(path).rlike(SAMPLE_PATHS),
        lower(path).rlike(SETTINGS_PATHS),
    ]
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions voting 0 or 1 on the feature array ``x``."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        num_trees: int = 25,
        max_depth: int = 8,
        max_findings: int = 20_000,
        seed: int = 42,
    ) -> "SecretForest":
        """Train on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        These are the columns of ``find_secrets``, with human-reviewed labels. At most
        ``max_findings`` distinct findings are sampled by hash. Those with a null value or label
        are dropped; if none remain, the model classifies every candidate as a secret.
        """
        labelled = findings.select("value", "before", "after", "path", "is_secret")
        sample = (
            labelled.dropna(subset=["value", "is_secret"])
            .distinct()
            .orderBy(xxhash64(*labelled.columns))
            .limit(max_findings)
        )
        features = array_to_vector(
            _extract_features(struct(*labelled.columns), col("path"))
        )
        examples, count = materialize_with_count(
            sample.select(
                features.alias("features"), col("is_secret").cast("int").alias("label")
            )
        )
        if count == 0:
            return cls(("1",))
        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        ).fit(examples.coalesce(1))
        return cls(tuple(map(tree_sql, forest.trees)))

    def scores(self, features_column: str) -> Column:
        """Return the fraction of trees voting secret for each array in ``features_column``."""
        votes = " + ".join(self.trees)
        return expr(
            f"transform({features_column}, x -> double({votes}) / {len(self.trees)})"
        )


def tree_sql(tree: DecisionTreeClassificationModel) -> str:
    """Compile a decision tree to a SQL expression over the feature array ``x``.

    PySpark only exposes the nodes through the debug string, which lists them in preorder.
    """
    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", tree.toDebugString
    )

    def parse_subtree() -> str:
        feature, threshold, vote = next(nodes).groups()
        return (
            vote
            or f"if(x[{feature}] <= {threshold}D, {parse_subtree()}, {parse_subtree()})"
        )

    return parse_subtree()


def _score_candidates(
    documents: DataFrame, forest: SecretForest, path_column: str | None
) -> DataFrame:
    """Return each input ``row`` with its ``path`` and its scored candidates as ``findings``."""

    def add_context(matches: Column) -> Column:
        def resize_context(match: Column, i: Column) -> Column:
            # Include the previous match: a value's key name may be long enough to be a candidate.
            before = concat_ws("", get(matches, i - 1)["value"], match["before"])
            match = match.withField("before", right(before, lit(CONTEXT_CHARACTERS)))
            return match.withField(
                "after", left(match["after"], lit(CONTEXT_CHARACTERS))
            )

        return transform(matches, resize_context)

    def sort_and_deduplicate(matches: Column) -> Column:
        """Sort by start offset, longest first, and deduplicate spans matched by both patterns."""
        keyed = transform(
            matches,
            lambda match, i: struct(
                match["start"], -match["end"], i, match.alias("match")
            ),
        )
        return let(sort_array(keyed)["match"], deduplicate)

    def deduplicate(sorted_matches: Column) -> Column:
        def is_new_span(match: Column, i: Column) -> Column:
            prev = get(sorted_matches, i - 1)
            return (
                (i == 0)
                | (match["start"] != prev["start"])
                | (match["end"] != prev["end"])
            )

        return F.filter(sorted_matches, is_new_span)

    path = col(path_column) if path_column else lit(None)
    pattern_matches = (
        let(find_regex_matches(text_or_empty(), pattern), add_context)
        for pattern in (CANDIDATE_PATTERN, KEYWORD_PREFIXED_PATTERN)
    )
    candidates = sort_and_deduplicate(concat(*pattern_matches))
    features = transform(
        "candidates", lambda match: _extract_features(match, col("path"))
    )
    findings = zip_with(
        "candidates",
        forest.scores("features"),
        lambda match, score: match.withField("score", score),
    )
    return (
        documents.select(
            struct("*").alias("row"),
            path.cast("string").alias("path"),
            candidates.alias("candidates"),
        )
        .withColumn("features", features)
        .select("row", "path", findings.alias("findings"))
    )


def _filter_secret_findings(min_score: float) -> Column:
    """Keep ``findings`` scoring at least ``min_score``, then drop those nested in another."""

    def drop_nested(accepted: Column) -> Column:
        max_ends = array_prepend(prefix_scan(accepted["end"], greatest), 0)
        return let(
            max_ends,
            lambda ends: F.filter(
                accepted, lambda finding, i: finding["end"] > ends[i]
            ),
        )

    return let(
        F.filter("findings", lambda finding: finding["score"] >= min_score), drop_nested
    )


def find_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return one row per candidate for review, with its ``score`` and ``is_secret`` prediction.

    Each row also has ``doc_id``, ``path``, the ``value`` with its ``start`` and ``end``, and the
    context ``before`` and ``after`` it. Null and empty texts have no candidates, a null path
    is treated as neutral, and duplicate rows produce duplicate findings.
    """
    scored = _score_candidates(documents, forest, path_column)
    findings = scored.select("row.doc_id", "path", inline("findings"))
    return findings.withColumn("is_secret", col("score") >= min_score)


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``n_secrets``, ``n_candidates`` and secret ``spans`` per row, omitting the values."""
    secrets = _filter_secret_findings(min_score)
    return _score_candidates(documents, forest, path_column).select(
        "row.doc_id",
        size(secrets).cast("long").alias("n_secrets"),
        size("findings").cast("long").alias("n_candidates"),
        transform(
            secrets, lambda finding: finding.dropFields("value", "before", "after")
        ).alias("spans"),
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each secret with ``[SECRET]``, keeping all rows and columns. Null text stays null."""
    secrets = _filter_secret_findings(min_score)
    spans = transform(
        secrets,
        lambda finding: finding.withField("replacement", lit(REDACTION_PLACEHOLDER)),
    )
    redacted = replace_spans(col("row.text"), spans)
    row = col("row")
    return _score_candidates(documents, forest, path_column).select(
        *(
            (redacted if name == "text" else row[name]).alias(name)
            for name in documents.columns
        )
    )
