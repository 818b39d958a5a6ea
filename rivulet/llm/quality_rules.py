"""Clean documents line by line, then judge what is left.

Each line is held against three rules: prose ends in closing punctuation, navigation is a
row of short items parted by bars or arrows, and boilerplate is one of the notices that
sites print under their texts. Lines that fail go. A document fails if it loses more than
``MAX_LOSS`` of its characters, if too many of its words carry symbols, or if it fails the
base rules on length and repetition.

Null text has no words and fails. Repeated rows are judged alike. An empty table gives an
empty result. Only DataFrame expressions over a single row are used: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text import SPACES, lines, n_code_points, n_of, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOSS = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
SYMBOLS = "#*$%&|<>"

CLOSERS = "\"')]\u00bb\u201c\u201d\u2019"
# Marks that close a sentence or clause, by script: Latin, Greek and Cyrillic; Chinese and
# Japanese; Indic; Arabic and Urdu; Burmese; Khmer; Ethiopic; Armenian; Tibetan.
ENDS_SENTENCE = (
    ".!?:;\u2026\u203d" "\u3002\uff01\uff1f\uff0e\uff1a\uff1b" "\u0964\u0965" "\u061f\u06d4\u061b" "\u104a\u104b" "\u17d4\u17d5"
    "\u1362\u1367\u1368" "\u0589\u055e\u055c" "\u0f0d\u0f0e"
)
# Thai and Lao sentences end without a mark.
UNMARKED = "[\u0e00-\u0eff]"
BARS = "|\u00bb\u203a\u2022"
# Single words of menus, in English, German, French and Spanish.
MENU = (
    "home", "menu", "search", "login", "log in", "sign up", "next", "previous", "contact", "share",
    "startseite", "suche", "anmelden", "weiter", "kontakt", "teilen",
    "accueil", "recherche", "connexion", "suivant", "partager",
    "inicio", "buscar", "iniciar sesi\u00f3n", "siguiente", "contacto", "compartir",
)
NOTICES = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "subscribe to our newsletter", "lorem ipsum", "click here",
    "alle rechte vorbehalten", "datenschutzerkl\u00e4rung", "newsletter abonnieren",
    "tous droits r\u00e9serv\u00e9s", "politique de confidentialit\u00e9", "cliquez ici",
    "todos los derechos reservados", "pol\u00edtica de privacidad", "haga clic aqu\u00ed",
)


def failed_line(line: Column, lower: Column) -> Column:
    """Whether a line, given also in lower case, fails one of the rules; blank lines pass.

    It fails without the closing punctuation of any script (Thai and Lao need none), with three or more doubled exclamation marks, as a
    row of four or more items parted by bars, as a single menu word, or with a site notice.
    """
    bare = F.btrim(line, F.lit(SPACES))
    last = F.right(F.rtrim(F.right(bare, F.lit(8)), F.lit(CLOSERS)), F.lit(1))
    shouts = F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit(""))) >= 6
    notice = F.lit(False)
    for phrase in NOTICES:
        notice = notice | lower.contains(phrase)
    unpunctuated = ~F.contains(F.lit(ENDS_SENTENCE), last) & ~last.rlike(UNMARKED)
    return (bare != "") & (unpunctuated | shouts | (n_of(line, BARS) >= 3) | F.trim(lower).isin(*MENU) | notice)


def _bound(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often the lambda uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def repeated_window_words(terms: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``terms``.

    Each window becomes one long, its hash with its place in the low bits. Sorted, equal
    windows meet as neighbours, whose words are then compared; the places of those that
    are equal are marked together with the two words that follow them.
    """
    n = F.size(terms)
    room = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n)))

    def same(a: Column, b: Column, low: Column, high: Column) -> Column:
        i, j = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        return (a.bitwiseXOR(b).bitwiseAND(high) == 0) & (F.get(terms, i) == F.get(terms, j)) & (
            F.get(terms, i + 1) == F.get(terms, j + 1)) & (F.get(terms, i + 2) == F.get(terms, j + 2))

    def marked(high: Column) -> Column:
        low = F.bitwise_not(high)
        windows = _bound(F.transform(terms, lambda w: F.xxhash64(w)), lambda h: F.transform(
            F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))
            .bitwiseAND(high).bitwiseOR(i)))
        found = _bound(F.sort_array(windows), lambda w: F.filter(
            w, lambda x, k: same(x, F.get(w, k + 1), low, high) | same(x, F.get(w, k - 1), low, high)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            found, lambda x: F.sequence(x.bitwiseAND(low), x.bitwiseAND(low) + 2)))))

    return F.when(n >= 3, _bound(-room, marked)).otherwise(0)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with base counts, verdicts and ``clean_text``, the text without failed lines."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("_words", words(text)).withColumn("_lines", lines(text))
    counted = counted.withColumn("_lower", lines(F.lower(text)))
    spoken = F.filter("_lines", lambda x: F.btrim(x, F.lit(SPACES)) != "")
    kept = F.filter("_lines", lambda x, i: ~failed_line(x, F.get("_lower", i)))
    counted = (
        counted.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", n_code_points(F.array_join("_words", "")))
        .withColumn("n_symbols", n_of(text, SYMBOLS).cast("long"))
        .withColumn("n_dup_lines", (F.size(spoken) - F.size(F.array_distinct(spoken))).cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(F.col("_words")).cast("long"))
        .withColumn("clean_text", F.array_join(kept, "\n"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    loss = F.length(F.array_join(words(F.col("clean_text")), "")) < (1 - MAX_LOSS) * F.col("word_chars")
    symbols = F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")
    return (counted.withColumn("base_failed", failed).withColumn("kept", ~(failed | loss | symbols))
            .drop("_words", "_lines", "_lower"))
