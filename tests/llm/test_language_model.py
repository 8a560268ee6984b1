import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from statloom.llm import batches, exchange, language_model, queries
from statloom.llm.arrays import mix64
from statloom.llm.hash_arrays import HashArrays, qualify_path
from statloom.llm.language_model import NgramModel
from tests.llm.corpus import row_multiset, make_documents_df, split_lowercase_words

END_TOKEN = " "


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token
            for text in texts
            for token in [*split_lowercase_words(text), END_TOKEN]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.total = Counter()
        self.set_aside = defaultdict(float)
        for n, counts in self.counts.items():
            t = Counter(counts.values())
            y = t[1] / max(t[1] + 2 * t[2], 1)
            estimates = [
                k - (k + 1) * y * t[k + 1] / t[k]
                for k in (1, 2, 3)
                if t[k] and t[k + 1]
            ]
            self.discounts[n] = [
                0,
                *(
                    estimates
                    if len(estimates) == 3 and min(estimates) > 0
                    else (0.5, 1, 1.5)
                ),
            ]
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def ngrams(self, text):
        tokens = [*[None] * (self.order - 1), *split_lowercase_words(text), END_TOKEN]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.total[context]:
            return backoff_prob
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.set_aside[context] * backoff_prob) / self.total[
            context
        ]

    def scores(self, text):
        counts = [
            self.words[token] for token in [*split_lowercase_words(text), END_TOKEN]
        ]
        smoothed_total = self.words.total() + len(self.words)
        base_score = sum(
            math.log10((count + 1) / (smoothed_total + 1)) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(map(math.log10, map(self.probability, self.ngrams(text)))),
        )


def assert_scores(scored_df, reference, rows):
    actual = scored_df.select("n_tokens", "n_known", "base_score", "score").collect()
    assert np.array(actual) == pytest.approx(
        np.array([reference.scores(text) for _, text in rows]), rel=1e-9
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 1024), (4, 2)])
def test_scores_match_reference(spark, corpus, tmp_path, monkeypatch, order, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    training_rows = corpus[120:]
    NgramModel.fit(
        make_documents_df(spark, training_rows),
        order,
        f"file://{tmp_path}/model",
        shard_bytes=60_000,
    )
    model = NgramModel.load(f"{tmp_path}/model")
    assert model.n_shards > 3
    assert_scores(
        model.score(make_documents_df(spark, corpus)),
        ReferenceKneserNey([text for _, text in training_rows], order),
        corpus,
    )


def test_scores_match_with_and_without_memory_mapping(spark, corpus, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 100_000)
    monkeypatch.setattr(batches, "BATCH_ROWS", 70)
    model = NgramModel.fit(make_documents_df(spark, corpus[:40]), shard_bytes=30_000)
    docs_df = make_documents_df(spark, [*corpus, *[(None, "one row many times")] * 300])
    assert row_multiset(model.score(docs_df, mapped_bytes=0), "*") == row_multiset(
        model.score(docs_df), "*"
    )


def test_reference_probabilities_sum_to_one(corpus):
    reference = ReferenceKneserNey([text for _, text in corpus[:20]], 3)
    for context in [(None, None), ("of", "the"), ("never", "seen")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_query_excludes_held_out_documents_from_training(spark, small_dir, corpus):
    rows = corpus[:200]
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    reference = ReferenceKneserNey(training_texts, 3)
    scored_df = queries.perplexity_scores(spark, small_dir).orderBy("doc_id")
    assert_scores(scored_df, reference, rows)
    summary = scored_df.selectExpr(
        "count_if(NOT held_out)", "max(train_tokens)"
    ).first()
    assert summary == (len(training_texts), reference.words.total())


def test_empty_model_assigns_probability_one_to_every_token(spark):
    model = NgramModel.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [(1, "two words")])).first() == (
        1,
        3,
        0,
        0,
        0,
        1,
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
    with pytest.raises(FileExistsError):
        NgramModel.fit(make_documents_df(spark, []), folder=model.folder)


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./scratch", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://shared")
    try:
        assert qualify_path(spark, "/scratch/model") == "viewfs://shared/scratch/model"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_hash_arrays_return_stored_values_and_zeros_for_missing_keys(tmp_path):
    table = HashArrays(str(tmp_path), 3, 2)
    hashes = np.sort(mix64(np.arange(50_000)))
    counts = [hashes % 7, hashes >> 20]
    for shard in (0, 1, 2, 2):
        in_shard = exchange.assign_shards(hashes, 3) == shard
        table.write_shard(
            shard, hashes[in_shard], [column[in_shard] for column in counts]
        )
    values, indices = table.get(
        np.concatenate([hashes[::-1], mix64(np.arange(-999, 0))])
    )
    assert (values[:, indices[:50_000]] == np.array(counts)[:, ::-1]).all()
    assert not values[:, indices[50_000:]].any()
