"""Brand extraction from free text using an ordered list of regex rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    try_divide,
    upper,
    when,
    xxhash64,
)

from shelfscope.functions.text import fill_null
from shelfscope.operators.core.lookup import MAX_INLINE_ROWS, Lookup

_WORD_CHARACTERS = r"\p{L}\p{N}_"
# Java lookbehind steps by code point only if the pattern contains a supplementary (non-BMP)
# character, so the class includes one even though \p{L} already covers it.
_WORD = f"[{_WORD_CHARACTERS}\N{MATHEMATICAL BOLD CAPITAL A}]"
# Java's built-in \b treats combining accents and emoji variation selectors as word characters.
_BOUNDARY = f"(?:(?<!{_WORD})(?={_WORD})|(?<={_WORD})(?!{_WORD}))"

# Regexes that classify rule patterns. A pattern without groups or repetition can be split on `|`.
# Each alternative may be a single word, start with a whole word, or start with a literal prefix.
_SPLITTABLE = r"\A(?:\\b|\[[^\[\]\\|]++\]|[^\\\[\](){}*+])*+\z"
_SINGLE_WORD = rf"\A\\b{_WORD}+\\b\z"
_FIRST_WORD = rf"\A\\b({_WORD}+)(?:\\b|[ -]|\[(?:- ?| -?)\])(?!\?)"
_LITERAL_PREFIX = rf"\A(?:\\b)?({_WORD}+)(?!\?)"


class BrandRules:
    r"""Applies a rule table (`rule_no`, `brand_pattern`, `brand`) to any text column.

    A rule matches if its pattern occurs anywhere in the text, ignoring case. All Unicode letters
    and digits, and `_`, count as word characters for `\b`.

    Evaluating every pattern on every row would dominate build time. Instead, each alternative of a
    pattern is indexed by its first word, and candidates are looked up by the words in the text.
    Most alternatives are a single word and need no regex evaluation. Those without a fixed first
    word are indexed under `''`, which is looked up for every text.
    """

    def __init__(self, rules: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS):
        self._rules = rules
        self._index = Lookup(_split_alternatives(rules), "word", max_inline_rows)

    def digest(self) -> str:
        """Return a checksum that changes whenever a rule changes."""
        hashes = xxhash64("rule_no", "brand_pattern", "brand").cast("decimal(20)")
        return str(self._rules.agg(F.sum(hashes)).first()[0])

    def with_brand(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `brand` and `rule_no` from the lowest-numbered matching rule, or `''` and null."""
        return (
            self._with_candidates(df, text_col)
            .withColumn("_winner", array_min(_matching_candidates(text_col)))
            .select(
                *df.columns,
                fill_null("_winner.brand").alias("brand"),
                "_winner.rule_no",
            )
        )

    def fill_in(self, listings: DataFrame, only_where: str = "true") -> DataFrame:
        """Fill empty brands from `title` for listings matching the SQL predicate `only_where`."""
        unbranded_title = expr(f"if(brand = '' AND {only_where}, title, NULL)")
        with_title = listings.withColumn("_title", unbranded_title)
        matched_brand = array_min(_matching_candidates("_title"))["brand"]
        return (
            self._with_candidates(with_title, "_title")
            .withColumn("brand", coalesce(matched_brand, "brand"))
            .select(listings.columns)
        )

    def coverage(self, df: DataFrame, text_col: str) -> DataFrame:
        """Count each rule's total matches, first matches and matches shadowed by earlier rules."""
        matched_rule_nos = sort_array(
            array_distinct(_matching_candidates(text_col)["rule_no"])
        )
        match_counts = (
            self._with_candidates(df, text_col)
            .select(posexplode(matched_rule_nos).alias("position", "rule_no"))
            .groupBy("rule_no")
            .agg(
                count("*").alias("n_matches"), expr("count_if(position = 0) AS n_wins")
            )
        )
        n_rows = df.agg(count("*")).scalar()
        return (
            self._rules.select("rule_no", "brand")
            .join(match_counts, "rule_no", "left")
            .fillna(0)
            .withColumn("n_shadowed", col("n_matches") - col("n_wins"))
            .withColumn("win_share", try_divide("n_wins", n_rows))
        )

    def _with_candidates(self, df: DataFrame, text_col: str) -> DataFrame:
        words = regexp_extract_all("_folded", lit(f"[{_WORD_CHARACTERS}]+"), 0)
        casefolded = df.withColumn("_folded", _casefold(text_col))
        return self._index.attach(casefolded, array_append(words, ""), "_candidates")


def _matching_candidates(text: str) -> Column:
    matches = f"contains(_folded, rule.letters) AND replace({text}, 'İ', 'I') RLIKE rule.regex"
    return expr(f"filter(_candidates, rule -> rule.regex IS NULL OR ({matches}))")


def _split_alternatives(rules: DataFrame) -> DataFrame:
    """Return each alternative's first `word`, literal prefix (`letters`) and `regex`, if needed."""
    pattern = col("brand_pattern")
    alternative = col("alternative")
    is_splittable = pattern.rlike(_SPLITTABLE)
    alternatives = when(is_splittable, split(pattern, r"\|")).otherwise(array(pattern))
    regex = concat(lit("(?iU)"), replace(alternative, lit(r"\b"), lit(_BOUNDARY)))

    def extract_prefix(prefix_regex: str) -> Column:
        prefix = _casefold(regexp_extract(alternative, prefix_regex, 1))
        return when(is_splittable, prefix).otherwise("")

    return rules.withColumn("alternative", explode(alternatives)).select(
        extract_prefix(_FIRST_WORD).alias("word"),
        "rule_no",
        "brand",
        extract_prefix(_LITERAL_PREFIX).alias("letters"),
        when(~alternative.rlike(_SINGLE_WORD), regex).alias("regex"),
    )


def _casefold(text: Column | str) -> Column:
    """Normalise text for case-insensitive matching, including the Turkish dotted capital I."""
    return upper(replace(lower(text), lit("i\N{COMBINING DOT ABOVE}"), lit("i")))
