"""Finding benchmark items in a corpus even with other numbers, names and units filled in.

Documents and items are turned into templates in which such words are typed placeholders. Windows of
the templates are joined by their hashes, and the windows that line up are checked for consistency:
where the item repeats a filler, the document must repeat one too. Only built-in functions are used.
The windows pass a filter of bounded size first, so few are shuffled even for a large benchmark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    forall,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from logtally.llm.documents import (
    document_key,
    pattern_windows,
    rolling_windows,
    bloom_prefilter,
    text_or_empty,
    slice_window,
    without,
)
from logtally.operators.spreading import Lookup
from logtally.session import materialize

# A token is a number, a unit sign, one kana or Han character, or a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_TOKEN_PATTERN = rf"[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°{_CJK_RANGES}]|[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++"
_PLACEHOLDER_PREFIX = "<"

# English words for numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed, temperature, money and share.
UNITS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent""".split()
# English words that often open a sentence or a question, and are no names for their capital.
SENTENCE_STARTERS = """after all an and as at before but by calculate compute do does each every find for from
    he her his how if in is it of on she so suppose that the their then there these they this to we
    what when where which while who why with you""".split()

_MIN_ITEM_TOKENS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.8,
    min_consistency: float = 0.75,
) -> DataFrame:
    """A row for each `document` and `item_id` of the `benchmark` that has leaked into it.

    An item has leaked if matching windows of `window` tokens cover `min_tokens` of its tokens, or
    `min_share` of a shorter item; case and punctuation don't matter. Windows with other fillers
    count if all that line up hold between them half a window of tokens that are no slots, and their
    fillers correspond one to one, to the degree `min_consistency`. Lists repeat values by chance,
    so failing that the span is judged again without the windows that are mostly slots. The rows
    give `covered_tokens`, their share as `coverage`, and whether the item was `reparameterised`.

    Texts of any length are searched whole. Null and empty texts match nothing, nor do items of
    under five tokens. Items with the same words are reported under their smallest id, repeated
    documents once. If either table is empty, so is the result.
    """
    index = materialize(_build_benchmark_index(benchmark, window))
    # There are no more widths than a window has tokens.
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        window
    ]
    readings = _build_token_views(docs.select(document_key(), "text"))
    windows = rolling_windows(readings, "reading", lit(widths)).select(
        "document", "position", "window_hash", slice_window("words").alias("words")
    )
    candidates = materialize(bloom_prefilter(windows, index, col("window_hash")))
    matches = _match_windows(candidates, index)

    pair = ["document", "item_id", "item_hash", "item_tokens"]
    places = sequence("item_position", col("item_position") + col("width") - 1)
    fillers = F.filter(
        arrays_zip("kinds", "item_words", "words"),
        lambda slot: slot["kinds"].startswith(_PLACEHOLDER_PREFIX),
    )
    slots = F.filter(
        places, lambda _, at: col("kinds")[at].startswith(_PLACEHOLDER_PREFIX)
    )
    is_wordy = 2 * F.size(slots) <= col("width")
    lined_up = matches.groupBy(*pair, "width", "diagonal").agg(
        _collect_array_union(places).alias("matched"),
        _collect_array_union(slots).alias("slots"),
        _collect_array_union(fillers).alias("fillers"),
        _collect_array_union(when(is_wordy, places)).alias("wordy"),
        _collect_array_union(when(is_wordy, fillers)).alias("wordy_fillers"),
        _collect_array_union(when(col("words") == col("item_words"), places)).alias(
            "verbatim"
        ),
    )
    has_wording = 2 * (F.size("matched") - F.size("slots")) >= col("width")
    accepted = (
        when(
            has_wording & (_consistency_score(col("fillers")) >= min_consistency),
            col("matched"),
        )
        .when(_consistency_score(col("wordy_fillers")) >= min_consistency, col("wordy"))
        .otherwise(col("verbatim"))
    )
    covered = col("covered_tokens")
    size = col("item_tokens")
    return (
        lined_up.groupBy(*pair)
        .agg(
            F.size(_collect_array_union(accepted)).alias("covered_tokens"),
            F.size(_collect_array_union(col("verbatim"))).alias("verbatim_tokens"),
        )
        .filter(covered >= least(lit(min_tokens), min_share * size))
        .select(
            "document",
            "item_id",
            "covered_tokens",
            (covered / size).alias("coverage"),
            (col("verbatim_tokens") < covered).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """The rows of `docs`, with all columns, in which `find_leaks` with `options` finds nothing."""
    return without(docs, find_contamination(docs, benchmark, **options))


def _to_placeholder(token: Column, word: Column) -> Column:
    """The typed placeholder for a `token`, or else its `word`, which is the token in lower case."""
    capitalised = (token != word) & (length(token) > 1) & (token != upper(token))
    return (
        when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
            "<number>",
        )
        .when(word.isin(UNITS), "<unit>")
        .when(capitalised & ~word.isin(SENTENCE_STARTERS), "<name>")
        .otherwise(word)
    )


def _build_token_views(texts: DataFrame) -> DataFrame:
    """Each `text` as its `words`, twice: the `reading` is its template once, and its words once.

    Capitals decide what is a name, so only the second reading finds a copy whose case was changed.
    """
    tokens = texts.withColumn(
        "tokens", regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)
    )
    words = tokens.withColumn("words", transform("tokens", lambda token: lower(token)))
    both = words.withColumn("template", zip_with("tokens", "words", _to_placeholder))
    readings = both.withColumn("reading", explode_outer(array("template", "words")))
    return readings.drop("text", "tokens", "template")


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    items = (
        _build_token_views(benchmark.select("item_id", "text"))
        .filter(F.size("words") >= _MIN_ITEM_TOKENS)
        .groupBy("words")
        .agg(
            F.min("item_id").alias("item_id"), collect_set("reading").alias("readings")
        )
        .select(
            "item_id",
            xxhash64("words").alias("item_hash"),
            F.size("words").alias("item_tokens"),
            "words",
            "readings",
        )
        .withColumn("reading", explode("readings"))
    )
    return (
        pattern_windows(items, "reading", window)
        .select(
            *("window_hash", "width", "item_id", "item_hash", "item_tokens"),
            col("position").alias("item_position"),
            slice_window("words").alias("item_words"),
            slice_window("reading").alias("kinds"),
        )
        .distinct()
    )


def _match_windows(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """The pairs of equal windows, each on a `diagonal`: where its item starts in the document.

    A window of nothing but slots fits everywhere in any row of numbers and proves nothing alone.
    So it is looked for only at its own place on the diagonals that other windows have found.
    """
    is_bare = forall("kinds", lambda token: token.startswith(_PLACEHOLDER_PREFIX))
    anchors = materialize(
        Lookup(index.filter(~is_bare), ["window_hash"])
        .join(candidates, spread=col("document"))
        .withColumn("diagonal", col("position") - col("item_position"))
    )
    diagonals = anchors.select("document", "item_hash", "diagonal").distinct()
    extensions = (
        Lookup(index.filter(is_bare), ["item_hash"])
        .join(diagonals, spread=col("document"))
        .withColumn("position", col("diagonal") + col("item_position"))
        .join(candidates.hint("merge"), ["document", "position", "window_hash"])
    )
    return anchors.unionByName(extensions)


def _collect_array_union(arrays: Column) -> Column:
    """The distinct elements of a group's arrays. A group is one item in one document."""
    return array_distinct(flatten(collect_set(arrays)))


def _consistency_score(fillers: Column) -> Column:
    """How nearly the distinct pairs of an item's and a document's fillers are one to one."""
    sides = [F.size(array_distinct(fillers[side])) for side in ("item_words", "words")]
    return coalesce(try_divide(least(*sides), F.size(fillers)), lit(1.0))
