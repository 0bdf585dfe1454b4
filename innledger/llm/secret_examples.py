"""Synthetic labelled findings to bootstrap the secret scanner until reviewed ones exist.

None of them is a real credential: values are derived from hashes of the row id and formatted to
resemble credentials or common false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    initcap,
    inline,
    left,
    lit,
    regexp_replace,
    repeat,
    replace,
    sha2,
    struct,
    transform,
    unhex,
    upper,
)

from innledger.functions.rows import array_literal
from innledger.llm.expressions import let
from innledger.llm.secret_scan import DICTIONARY

SECRET_NAMES = (
    "token password api_key apiKey secret client_secret ACCESS_TOKEN DB_PASSWORD auth"
)
NON_SECRET_NAMES = (
    "sha256 sha1 md5 commit checksum digest etag integrity request_id uuid revision"
)
OTHER_NAMES = "name title url class path note version date label type status see"
TOKEN_PREFIXES = "ghp_ sk- sk_live_ xoxb- AIza glpat- eyJ npm_"
PLACEHOLDERS = "<your-key> os.environ[ changeme [SECRET] required"
SYLLABLES = "an ch con der eau en er ght ing ion keit la ment nd ou pro que re sch st th tr ung wh"
PATHS = ".env config/prod.yaml src/main.py tests/test_api.py docs/setup.md yarn.lock forum web news"


def generate_synthetic_findings(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate ``count`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    df = spark.range(count, numPartitions=1)
    for build_columns in (
        _build_base_columns,
        _build_context_prefixes,
        _build_example_patterns,
    ):
        df = df.withColumns(build_columns())
    templates = [
        struct(
            value.alias("value"),
            before.alias("before"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, examples in (
            (True, _build_positive_examples(df)),
            (False, _build_negative_examples(df)),
        )
        for before, value in examples
    ]
    return df.select(
        inline(array(_random_choice("kind", templates))),
        _random_choice("after", ['"', "\n", concat(lit(" "), df.prose)]).alias("after"),
        _random_choice("path", PATHS.split()).alias("path"),
    )


def _build_base_columns() -> dict[str, Column]:
    prose = (
        _random_word("first", 2),
        _random_choice("second", DICTIONARY[::3]),
        _random_word("third", 2),
        lit(""),
    )
    return {
        "prose": concat_ws(" ", *prose),
        "sign": _random_choice(
            "sign", ["=", " = ", ' = "', '="', ": ", '": "', " = '"]
        ),
        "digest": sha2(col("id").cast("string"), 512),
        "length": _random_choice("length", [20, 24, 32, 32, 40, 40, 48, 64]),
        "issuer": _random_choice("issuer", TOKEN_PREFIXES.split()),
        "words": _random_choices("words", DICTIONARY, 5),
    }


def _build_context_prefixes() -> dict[str, Column]:
    """Build the columns of context text that precede a value."""
    names = {"secret": SECRET_NAMES, "harmless": NON_SECRET_NAMES, "other": OTHER_NAMES}
    keyword = _random_choice("keyword", ["key ", "token ", "secret. ", "password, "])
    separator = _random_choice("gap", [" ", "  ", "\t", " => ", ":   ", " -> "])
    spaced_prefix = concat(
        "prose", _random_choice("name", SECRET_NAMES.split()), separator
    )
    return {"after_keyword": concat("prose", keyword), "spaced": spaced_prefix} | {
        category: concat(
            "prose", _random_choice("name", names[category].split()), "sign"
        )
        for category in names
    }


def _build_example_patterns() -> dict[str, Column]:
    base64 = regexp_replace(F.base64(unhex("digest")), r"[\s=]", "")
    base62 = regexp_replace(base64, "[+/]", "")
    hexadecimal = _random_case(left("digest", "length"))
    contexts = [
        col(name) for name in ("prose", "other", "prose", "secret", "after_keyword")
    ]
    return {
        "unnamed": _random_choice("unnamed", contexts[:2]),
        "anywhere": _random_choice("anywhere", contexts),
        "announced": _random_choice("announced", [col("secret"), col("spaced")]),
        "base64": base64,
        "base62": left(base62, "length"),
        "hex": hexadecimal,
        "short": left(
            _random_choice("alphabet", [hexadecimal, base62]),
            _random_choice("short", [*range(10, 20)]),
        ),
        "number": regexp_replace("digest", "[a-f]", ""),
        "uuid": regexp_replace(
            "digest", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
    }


def _build_positive_examples(df: DataFrame) -> list[tuple[Column, Column]]:
    """Return (preceding context, value) pairs for credentials."""
    delimited_value = concat(
        df.short,
        _random_choice("break", [",", ";", " ", ", "]),
        df.base62.substr(-6, 6),
    )
    return [
        (df.spaced, _random_choice("spaced", [df.short, df.short, df.hex])),
        (
            df.announced,
            _random_choice(
                "odd",
                [
                    delimited_value,
                    left(df.base62, _random_choice("tiny", [6, 7, 8, 9])),
                ],
            ),
        ),
        (df.secret, df.hex),
        (df.secret, left(df.base64, df.length)),
        (df.secret, df.short),
        (
            df.secret,
            concat(df.short, _random_choice("tail", ["!", "#$", "!!", "***", "@1"])),
        ),
        (
            df.secret,
            concat(
                initcap(_random_word("phrase", 3)), df.number.substr(1, 3), lit("!")
            ),
        ),
        (df.anywhere, concat(df.issuer, df.base62)),
        (df.anywhere, concat(lit("AKIA"), upper(df.base62.substr(1, 16)))),
        (df.unnamed, left(df.base64, df.length + 12)),
        (lit("Authorization: Bearer "), _random_choice("bearer", [df.hex, df.base62])),
        (lit("postgres://admin:"), concat(df.short, lit("@db.example.com/app"))),
    ]


def _build_negative_examples(df: DataFrame) -> list[tuple[Column, Column]]:
    """Return (preceding context, value) pairs for non-secret values."""
    phrase = replace(
        array_join(F.slice(df.words, 1, 4), " "), lit(" "), _random_choice("by", "_-/.")
    )
    identifier = replace(initcap(array_join(df.words, " ")), lit(" "))
    mask = repeat(_random_choice("mask", "xX*0"), df.length)
    word = _random_choice(
        "word", [df.words[0], *(_random_word("word", size) for size in (1, 2, 3, 5))]
    )
    sentence = array_join(F.slice(df.words, 1, 3), " ")
    return [
        (
            df.spaced,
            concat(
                _random_case(word), _random_choice("stop", ["", "", "", ".", "?", ":"])
            ),
        ),
        (
            df.announced,
            _random_choice(
                "setting", [word, sentence, df.number.substr(1, 2), "{", "...)"]
            ),
        ),
        (
            df.harmless,
            _random_choice("checksum", [df.hex, left(df.base64, df.length), df.uuid]),
        ),
        (
            df.unnamed,
            _random_choice("id", [df.hex, df.uuid, left(df.number, df.length)]),
        ),
        (df.anywhere, _random_case(phrase)),
        (
            df.anywhere,
            concat(identifier, _random_choice("suffix", ["", "", "2", "V1", "64"])),
        ),
        (df.secret, upper(format_string("${%s_%s}", df.words[0], df.words[1]))),
        (df.secret, _random_choice("stand-in", PLACEHOLDERS.split())),
        (df.anywhere, concat(_random_choice("masked", ["", df.issuer]), mask)),
        (
            _random_choice("in prose", [df.prose, df.after_keyword]),
            _random_case(_random_word("long", 9)),
        ),
        (df.unnamed, _random_case(_random_word("longer", 12))),
        (
            df.other,
            _random_choice(
                "plain",
                [_random_word("plain", 4), df.number.substr(1, 10), "2024-03-09T12"],
            ),
        ),
    ]


def _random_choice(salt: str, options: Sequence) -> Column:
    """Pick one of ``options`` per row by hash. Different salts give independent picks."""
    if all(isinstance(option, str) for option in options):
        return _random_choices(salt, options, 1)[0]
    index = expr(f"int(pmod(xxhash64(id, '{salt}'), {len(options)}))")
    return array(*map(lit, options))[index]


def _random_choices(salt: str, options: Sequence[str], count: int) -> Column:
    index_sql = f"int(pmod(xxhash64(id, '{salt}', n), {len(options)}))"
    indices = expr(f"transform(sequence(1, {count}), n -> {index_sql})")
    return transform(indices, lambda index: array_literal(options, "string")[index])


def _random_word(salt: str, num_syllables: int) -> Column:
    return array_join(_random_choices(salt, SYLLABLES.split(), num_syllables), "")


def _random_case(value: Column) -> Column:
    return let(
        value,
        lambda text: _random_choice("case", [text, text, upper(text), initcap(text)]),
    )
