"""Filter documents by id without shuffling the text of the whole corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from matchloom.scratch import materialize

# Cap the bitmap at this many 64-bit words, regardless of the number of ids, so it can always be broadcast.
_MAX_WORDS = 1 << 21
_IDS_PER_WORD = 2


def split_by_id_bitmap(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` and those whose id definitely is not.

    A bitmap of hashed ids is checked at scan time. The false positive rate is about 3% for up to four million ids.
    It grows beyond that, which affects performance but not correctness.
    """
    n_words = min(_MAX_WORDS, ids.count() // _IDS_PER_WORD + 1)

    def get_word_index_and_mask(df: DataFrame) -> tuple:
        id_hash = xxhash64(df["doc_id"].cast("long"))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(id_hash, 64).cast("int")
        )
        return pmod(shiftright(id_hash, 6), n_words), bit_mask

    word_index, bit_mask = get_word_index_and_mask(ids)
    bitmap = materialize(
        ids.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = get_word_index_and_mask(docs)
    is_set = (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(bit_mask) != 0)
    return docs.join(broadcast(bitmap), is_set, "left_semi"), docs.join(
        broadcast(bitmap), is_set, "left_anti"
    )


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``ids``, preserving all columns."""
    candidates, non_candidates = split_by_id_bitmap(docs, ids)
    return candidates.join(
        ids, candidates["doc_id"] == ids["doc_id"], "left_anti"
    ).union(non_candidates)
