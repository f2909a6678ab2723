"""Coarse keyword-based topic labels and word counts for corpora that lack this metadata."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm.frames import with_kernel_columns, utf8_bytes
from tillwise.llm.words import NON_ALPHANUMERIC, split_words

# Lowercase keywords that identify each topic.
TOPIC_WORDS = {
    "commerce": "cart checkout customer delivery discount invoice order payment price shop",
    "computing": "api code com database http https key password server software token www",
    "law": "agreement copyright court law liability license licensed rights terms warranty",
    "science": "analysis experiment hypothesis protein research study theorem theory",
}


def with_topic(
    docs: DataFrame, topic_words: Mapping[str, str] = TOPIC_WORDS
) -> DataFrame:
    """Add ``n_words`` and the ``topic`` with the most keyword matches in each text.

    Ties go to the topic listed first. Null texts and texts with no matches are ``general``.
    """
    topics = ["general", *topic_words]

    def assign_topics(texts: pa.Array) -> dict:
        word_ids, vocabulary = split_words(texts, NON_ALPHANUMERIC)
        match_counts = [np.zeros(word_ids.rows)]
        for keywords in topic_words.values():
            is_keyword = np.asarray(
                pc.is_in(vocabulary, pa.array(keywords.split(), vocabulary.type))
            )
            positions = np.flatnonzero(is_keyword[word_ids.values])
            match_counts.append(
                np.bincount(word_ids.owner_of(positions), minlength=word_ids.rows)
            )
        return {
            "n_words": word_ids.lengths,
            "topic": [topics[i] for i in np.argmax(match_counts, axis=0)],
        }

    return with_kernel_columns(
        docs, assign_topics, "n_words long, topic string", utf8_bytes("text")
    )
