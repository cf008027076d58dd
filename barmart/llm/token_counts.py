"""Exact token counts that skip BPE merges for pre-tokens known to encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barmart.llm.arrays import row_sums
from barmart.llm.byte_bpe import ALPHABET, ByteBpe, load_tokenizer
from barmart.llm.documents import BLOCK_BYTES, Kernel, make_text_udf, with_struct_fields
from barmart.llm.words import Texts


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (excluding BOS and EOS tokens) for each text.

    Pre-tokens in ``get_single_token_strings`` count as one token; only the rest go through BPE merges. There is no
    shuffle, and the broadcast size is proportional to the vocabulary.

    Null and empty texts have zero tokens, and long texts are never truncated. Rows are counted independently, so
    duplicates and null ids have no effect. Existing columns with the output names are overwritten.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, get_single_token_strings(tokenizer))
    )
    count_udf = make_text_udf(
        lambda: _make_token_counter(*vocab_broadcast.value),
        "n_bytes bigint, n_tokens bigint",
        2 * BLOCK_BYTES,
    )
    return with_struct_fields(docs, count_udf("text"))


def get_single_token_strings(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of every vocabulary entry that encodes as a single token on its own.

    Vocabulary membership is not sufficient: a higher-priority merge can segment a string so that the merge that
    would produce it never applies. Each entry is therefore tokenized once to check.
    """
    char_to_byte = {char: byte for byte, char in enumerate(ALPHABET)}
    tokenize = tokenizer.model.tokenize
    strings = (
        string
        for string in tokenizer.get_vocab(with_added_tokens=False)
        if char_to_byte.keys() >= set(string)
    )
    return pa.array(
        [
            bytes(map(char_to_byte.get, string))
            for string in strings
            if len(tokenize(string)) == 1
        ],
        pa.binary(),
    )


def _make_token_counter(tokenizer: Tokenizer, single_token_strings: pa.Array) -> Kernel:
    bpe = ByteBpe(tokenizer)

    def count_block(texts: Texts) -> dict:
        offsets, indices, unique_pre_tokens = bpe.pre_tokens(texts)
        indices_to_encode = np.flatnonzero(
            ~pc.is_in(unique_pre_tokens, single_token_strings).to_numpy(
                zero_copy_only=False
            )
        )
        token_counts = np.ones(len(unique_pre_tokens), np.int64)
        token_counts[indices_to_encode] = (
            bpe.ids(unique_pre_tokens.take(indices_to_encode))
            .value_lengths()
            .to_numpy()
        )
        return {
            "n_bytes": np.diff(texts.offsets),
            "n_tokens": row_sums(token_counts[indices], offsets),
        }

    return count_block
