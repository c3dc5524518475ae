"""Benchmark text inside training documents, found through a positional inverted index.

Every benchmark item is cut into phrases of consecutive words. The index stores where the
documents hold the rarest words of the phrases; positions are shifted by a word's place in its
phrase, so that the lists of the two rarest words meet at the phrase's first word. The words
around such a meeting point then confirm an exact phrase, or all its words close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm.common import stage, table, text_digest, tidy

DIGEST = "digest of the text"

WINDOW = 13
# Benchmark tables up to this many rows are sent to every executor; larger ones are joined by a shuffle.
SMALL = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # lower() changes more than A-Z in other texts
    return F.array_remove(
        F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _SEPARATORS), ""
    )


def _small(staged: DataFrame) -> DataFrame:
    """A staged table, sent to every executor if its counted rows are few."""
    return F.broadcast(staged) if staged.count() <= SMALL else staged


def _phrases(items: DataFrame, window: int) -> DataFrame:
    """item_id and each run of `window` words as one text; shorter items are one phrase."""
    parts = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))),
        lambda i: F.array_join(F.slice("words", i + 1, window), " "),
    )
    items = items.select("item_id", words(F.col("text")).alias("words")).where("item_id is not null and size(words) > 0")
    return items.select("item_id", F.explode(parts).alias("phrase")).distinct()


def _rarest(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """phrase, term, place and turn (1, 2): the two words of each phrase that documents hold least often.

    A phrase with a word that no document holds is left out, as it cannot occur.
    """
    terms = phrases.select("phrase").distinct().select("phrase", F.posexplode(F.split("phrase", " ")).alias("place", "term"))
    terms = stage(terms, "phrase-terms")
    wanted = _small(stage(terms.select("term").distinct(), "benchmark-terms"))
    held = docs.select(F.explode(words(F.col("text"))).alias("term")).join(wanted, "term")
    held = stage(held.groupBy("term").agg(F.count(F.lit(1)).alias("held")), "term-counts")
    order = F.sort_array(F.collect_list(F.struct("held", "term", "place")))
    by_phrase = terms.join(held, "term", "left").groupBy("phrase").agg(order.alias("order"))
    two = F.posexplode(F.slice("order", 1, 2)).alias("turn", "rare")
    return by_phrase.where("order[0].held is not null").select("phrase", two).select("phrase", "turn", "rare.*")


def find_phrases(docs: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_words and `found`, an array of start, size and phrase.

    With a slack of 0 the words stand in the phrase's order without gaps. With a larger slack the
    two rarest words may be out of step by so many words, and all words of the phrase must stand
    within that distance of its place.
    """
    rare = stage(_rarest(phrases, docs), "rare-terms")
    wanted = _small(stage(rare.select("term").distinct(), "indexed-terms"))
    postings = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term")).join(wanted, "term")
    postings = stage(postings.select("term", "doc_id", "position"), "postings")

    starts = postings.join(rare.drop("held"), "term").withColumn("start", F.col("position") - F.col("place"))
    first = starts.where("turn = 0").select("doc_id", "phrase", "start")
    second = starts.where("turn = 1").select("doc_id", "phrase", F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)).alias("start"))
    single = first.where(~F.contains("phrase", F.lit(" ")))
    meet = first.join(second, ["doc_id", "phrase", "start"], "left_semi").union(single)
    meet = meet.groupBy("doc_id").agg(F.collect_set(F.struct("start", F.size(F.split("phrase", " ")).alias("size"), "phrase")).alias("near"))

    rows = docs.join(stage(meet, "meeting-points"), "doc_id", "left").select("doc_id", words(F.col("text")).alias("words"), "near")

    def confirmed(x: Column) -> Column:
        around = F.slice("words", F.greatest(x.start - slack, F.lit(0)) + 1, x.size + 2 * slack)
        if slack:
            return F.size(F.array_except(F.split(x.phrase, " "), around)) == 0
        return (x.start >= 0) & (F.array_join(around, " ") == x.phrase)

    found = F.when(F.col("near").isNotNull(), F.sort_array(F.filter("near", confirmed)))
    return rows.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))


def _covered(found: Column) -> Column:
    """How many words lie in at least one of the phrases, which are in order of their start."""

    def add(state: Column, x: Column) -> Column:
        end = F.greatest(state.end, x.start + x.size)
        return F.struct(end.alias("end"), (state.n + end - F.greatest(state.end, F.least(x.start, end))).alias("n"))

    return F.aggregate(found, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda s: s.n.cast("long"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    n_hit counts the words inside phrases of `items` (item_id, text), n_items the items these come
    from, and a document is contaminated if hits are at least `percent` per cent of its words.
    Null and empty texts have no words; items without an identifier or words are ignored. Rows
    that repeat an identifier repeat in the result, and documents without an identifier have no hits.
    """
    docs = docs.select("doc_id", "text")
    phrases = stage(_phrases(items, window), "phrases")
    rows = stage(find_phrases(docs, phrases), "phrase-hits")
    hits = rows.where("size(found) > 0").select("doc_id", F.explode("found.phrase").alias("phrase")).distinct()
    names = F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    hits = hits.join(phrases, "phrase").groupBy("doc_id").agg(names)
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(_covered(F.col("found")), F.lit(0).cast("long"))
    return (
        rows.join(stage(hits, "items-found"), "doc_id", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )


@tidy
def contaminated_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The digests of the texts in `docs` (DIGEST, text) with much text of `items`."""
    found = contamination(docs.select(F.col(DIGEST).alias("doc_id"), "text"), items)
    return found.where("contaminated").select(F.col("doc_id").alias(DIGEST))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns: those without much benchmark text.

    Texts are dropped and not identifiers, which may be null or shared.
    """
    docs = docs.withColumn(DIGEST, text_digest(F.col("text")))
    return docs.join(contaminated_texts(docs, items), DIGEST, "left_anti").drop(DIGEST)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and whether that rules it out."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
