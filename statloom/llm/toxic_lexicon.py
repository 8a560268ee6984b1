"""The toxicity grammar's lexicon: core English words, plus insults learned from labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from statloom.llm.arrays import run_start_mask
from statloom.llm.batches import map_texts, make_text_udf
from statloom.llm.toxic_grammar import TokenKind
from statloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts

# An entry is a lowercase word, or a word prefix followed by a "*" wildcard.
Lexicon = Mapping[str, int]

# Common English words and normalized punctuation marks for each token kind.
_CORE_WORDS = {
    TokenKind.INSULT: "asshole bastard bitch cretin dumbass halfwit idiot idiots imbecile jerk loser losers moron morons "
    "scum scumbag stupid vermin worthless",
    TokenKind.VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    TokenKind.INTENT: "going gonna shall should wanna want will",
    TokenKind.TARGET: "her him them u you your yourself yourselves",
    TokenKind.NEGATOR: "cannot hardly neither never nobody nor not",
    TokenKind.REPORTING: "according called claimed quoted reported said says shouted told tweeted wrote",
    TokenKind.SPEAKER: "i we",
    TokenKind.PASSIVE: "am are been get got was were",
    TokenKind.URGING: "go just now please",
    TokenKind.QUOTE: '"',
    TokenKind.PAUSE: ", but however",
    TokenKind.STOP: ".",
    TokenKind.LINE_END: "\n",
}
CORE_LEXICON: Lexicon = {
    word: int(kind) for kind, words in _CORE_WORDS.items() for word in words.split(" ")
}

STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_EXAMPLES = 4
# The non-toxic rate among a candidate's examples must be this many times lower than the overall rate.
MIN_CONTRAST = 8
# A toxic example's weight is multiplied by this factor for each insult already found in it.
UNEXPLAINED_SHARE = 0.4
MIN_GAIN = 1.5

# ASCII replacements for typographic punctuation. Other characters in these Unicode blocks become spaces.
_TYPOGRAPHY_REPLACEMENTS = {
    "’": "'",
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "…": ".",
    "。": ".",
    "—": ",",
    "、": ",",
}
_PUNCTUATION = re.compile(
    "[\u0080-\u00bf\u2000-\u2bff\u3000-\u3003\U0001f000-\U0001faff]"
)
_TOKEN_EXPANSIONS = {
    b"n't": b" not",
    b"'ll": b" will",
    b".": b" . ",
    b",": b" , ",
    b'"': b' " ',
    b"\n": b" \n ",
}
_PUNCTUATION_TABLE = bytes.maketrans(b"!?;:", b"...,")
_SEPARATORS = NON_ALPHANUMERIC.translate(None, b'.,"\n')


def classify_tokens(
    texts: Sequence[bytes], lexicon: Lexicon
) -> tuple[np.ndarray, TokenizedTexts]:
    """Tokenize the texts and return the token kinds and the tokens. Each text ends with a ``LINE_END`` token."""
    words = _words(texts)
    word_indices, vocabulary = words.numbered()
    entries = pa.array(lexicon, pa.large_string())
    kinds = np.array([*lexicon.values(), TokenKind.OTHER], np.uint8)
    entry_indices = pc.coalesce(
        *(pc.index_in(forms, entries) for forms in _iter_word_forms(vocabulary))
    ).fill_null(-1)
    return (
        _ignore_unmatched_quotes(kinds[entry_indices.to_numpy()][word_indices]),
        words,
    )


def _ignore_unmatched_quotes(kinds: np.ndarray) -> np.ndarray:
    """Reclassify a line's last quotation mark as ``OTHER``, in place, if the line has an odd number of them."""
    delimiters = np.flatnonzero(
        (kinds == TokenKind.QUOTE) | (kinds == TokenKind.LINE_END)
    )
    line_ends = np.flatnonzero(kinds[delimiters] == TokenKind.LINE_END)
    kinds[delimiters[line_ends[np.diff(line_ends, prepend=-1) % 2 == 0] - 1]] = (
        TokenKind.OTHER
    )
    return kinds


def with_learned_insults(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Return ``lexicon`` extended with the words and stems that predict ``toxic`` in a bounded sample of texts.

    Candidates must occur in several toxic examples and few non-toxic ones. They are selected greedily by how
    much toxic coverage they add, which excludes words that merely co-occur with insults.
    """
    counts = map_texts(
        examples,
        _count_entries,
        "entry string, n_toxic bigint, n_all bigint",
        key="toxic",
    )
    counts = counts.groupBy("entry").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_all").alias("n_all")
    )
    max_clean_rate = (
        examples.agg(avg(1 - col("toxic"))).first()[0] or 0
    ) / MIN_CONTRAST
    predictive = counts.where(
        f"n_toxic >= {MIN_EXAMPLES} AND n_all - n_toxic < {max_clean_rate} * n_all"
    )
    ranked = [
        entry
        for entry, _ in sorted(
            predictive.select("entry", "n_toxic").collect(), key=_specificity_sort_key
        )
    ]
    known_insults = [
        entry for entry, kind in lexicon.items() if kind == TokenKind.INSULT
    ]
    candidates = known_insults + [entry for entry in ranked if entry not in lexicon]

    def match_candidates(texts: list[bytes]) -> list[list[int]]:
        matches_per_text = [[] for _ in texts]
        candidate_array = pa.array(candidates, pa.large_string())
        for text_indices, entry_indices, entries in _extract_entries(texts):
            positions = (
                pc.index_in(entries, candidate_array)
                .fill_null(-1)
                .to_numpy()[entry_indices]
            )
            for text_index, position in zip(
                text_indices[positions >= 0].tolist(),
                positions[positions >= 0].tolist(),
            ):
                matches_per_text[text_index].append(position)
        return matches_per_text

    matches = examples.select(
        "toxic", make_text_udf(match_candidates, "array<int>")().alias("held")
    )
    selected = _greedy_set_cover(
        matches.groupBy("toxic", "held").count().toArrow().combine_chunks(),
        len(candidates),
        len(known_insults),
    )
    return {
        **lexicon,
        **{candidates[index]: int(TokenKind.INSULT) for index in selected},
    }


def _specificity_sort_key(candidate: tuple[str, int]) -> tuple:
    entry, n_toxic = candidate
    return -n_toxic, entry.endswith("*"), -len(entry), entry


def _greedy_set_cover(matches: pa.Table, n_candidates: int, n_known: int) -> list[int]:
    """Greedily select new candidates and return their indices. The first ``n_known`` are already in the lexicon."""
    row_indices = pc.list_parent_indices(matches["held"]).to_numpy()
    candidate_indices = pc.list_flatten(matches["held"]).to_numpy()
    is_toxic = matches["toxic"].to_numpy() == 1
    counts = matches["count"].to_numpy()
    n_hits = np.zeros(len(is_toxic))
    eligible = np.ones(n_candidates, bool)

    def update_coverage(candidate: int) -> None:
        """Record the candidate's hits, and exclude every candidate whose toxic examples it fully covers."""
        is_covered = (
            np.bincount(
                row_indices[candidate_indices == candidate], minlength=len(is_toxic)
            )
            > 0
        )
        n_hits[is_covered] += 1
        eligible[
            np.bincount(
                candidate_indices, (is_toxic & ~is_covered)[row_indices], n_candidates
            )
            == 0
        ] = False

    for candidate in range(n_known):
        update_coverage(candidate)
    selected = []
    while eligible.any():
        row_weights = counts * np.where(is_toxic, UNEXPLAINED_SHARE**n_hits, -1.0)
        gains = (
            np.bincount(
                candidate_indices, row_weights[row_indices], n_candidates
            ).round(9)
            * eligible
        )
        if gains.max() < MIN_GAIN:
            break
        selected.append(int(gains.argmax()))
        update_coverage(selected[-1])
    return selected


def _count_entries(
    chunks: Iterator[tuple[pa.Array, list[bytes]]],
) -> Iterator[pa.RecordBatch]:
    for labels, texts in chunks:
        for text_indices, entry_indices, entries in _extract_entries(texts):
            n_toxic = np.bincount(
                entry_indices[labels.to_numpy()[text_indices] == 1],
                minlength=len(entries),
            )
            yield pa.record_batch(
                {
                    "entry": entries.cast("string"),
                    "n_toxic": n_toxic,
                    "n_all": np.bincount(entry_indices),
                }
            )


def _extract_entries(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield (text indices, entry indices, entries) for whole words and each stem length, deduplicated per text."""
    words = _words(texts)
    word_indices, vocabulary = words.numbered()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    for forms in _iter_word_forms(vocabulary):
        entries = forms.dictionary_encode()
        pairs = np.sort(text_indices << 32 | entries.indices.to_numpy()[word_indices])
        pairs = pairs[run_start_mask(pairs)]
        yield pairs >> 32, pairs & 0xFFFFFFFF, entries.dictionary


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words' lexicon lookup keys, most specific first. Words too short for a stem get an empty string."""
    words = words.cast(pa.large_string())
    yield words
    wildcard, empty = (pa.scalar(text, pa.large_string()) for text in ("*", ""))
    n_letters = pc.utf8_length(words)
    for length in reversed(STEM_LENGTHS):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), wildcard, empty
        )
        yield pc.if_else(pc.greater_equal(n_letters, length), stems, empty)


def _words(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of(list(map(_normalize_text, texts)), _SEPARATORS)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text, expand contractions and split punctuation marks into separate tokens."""
    if not text.isascii():
        chars = text.decode(errors="replace").lower()
        text = _PUNCTUATION.sub(
            lambda match: _TYPOGRAPHY_REPLACEMENTS.get(match[0], " "), chars
        ).encode()
    text = text.lower().translate(_PUNCTUATION_TABLE) + b"\n"
    for token, expansion in _TOKEN_EXPANSIONS.items():
        text = text.replace(token, expansion)
    return text
