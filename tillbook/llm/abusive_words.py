"""Blocklist for the abusive-language quality rule: common English insults plus words learned from labelled data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import named

# Common English insults.
ENGLISH_INSULTS = tuple(
    """asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag slut stupid trash whore worthless""".split()
)

MAX_LABELS = 20_000
MAX_WORDS = 10_000

# A word is abusive if it occurs in several unrelated toxic documents, occurs mostly in toxic documents,
# and is rare among non-toxic ones.
_IS_ABUSIVE = (
    "families >= 5 AND toxic >= 3 * harmless AND 1000 * harmless <= {harmless_texts}"
)

# Limiting word length also bounds the size of the list sent to every task.
_WORD_PATTERN = r"(?<!\pL)\pL{2,40}+(?!\pL)"


def learn_abusive_words(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labels: int = MAX_LABELS,
    max_words: int = MAX_WORDS,
) -> tuple[str, ...]:
    """Learn lowercase words, in any language, that indicate a toxic label in `labels_df` (`doc_id`, `toxic`).

    Fits on at most `max_labels` IDs, sampled by hash, and returns up to `max_words` words with the highest support.
    Documents with the same word-bigram MinHash count as one near-duplicate cluster (`family`), so copies of a single
    toxic document cannot turn its benign words into false positives.

    Null IDs and labels are ignored, and conflicting labels resolve to toxic. Null or empty text contributes no
    words, other columns are ignored, and empty input returns no words.
    """
    doc_labels_df = (
        labels_df.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(*named(is_toxic="max(int(toxic)) > 0"))
    )
    sample_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    minhash_expr = "array_min(transform(words, (word, place) -> xxhash64(word, get(words, place + 1))))"
    doc_words_df = (
        labelled_df.selectExpr(
            "is_toxic",
            f"regexp_extract_all(lower(text), r'{_WORD_PATTERN}', 0) AS words",
        )
        .selectExpr(
            "is_toxic", "words", f"if(is_toxic, {minhash_expr}, NULL) AS family"
        )
        .selectExpr("is_toxic", "family", "explode(array_distinct(words)) AS word")
    )
    counts_df = doc_words_df.groupBy("word").agg(
        *named(
            families="count(DISTINCT family)",
            toxic="count_if(is_toxic)",
            harmless="count_if(NOT is_toxic)",
        )
    )
    abusive_df = counts_df.filter(
        _IS_ABUSIVE.format(harmless_texts=labelled_df.filter("NOT is_toxic").count())
    )
    return tuple(
        row.word
        for row in abusive_df.orderBy(F.desc("families"), "word").take(max_words)
    )
