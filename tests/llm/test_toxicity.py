import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import queries
from statloom.llm.tables import read_table
from statloom.llm.toxic_grammar import PRIOR_WEIGHTS, Grammar
from statloom.llm.toxic_lexicon import CORE_LEXICON
from statloom.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    random_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# The abusive sentences in this file are synthetic test data.
CLAUSES = {
    "You are an IDIOT!": [("insult", "targeted")],
    "What a stupid, stupid, stupid rule": [("insult", "more_insults")],
    "You aren’t an idiot.": [("negated",)],
    "It is not fair, you moron": [("insult", "targeted")],
    "Not one of the many people here is as stupid": [("insult",)],
    "She said that you were a loser. Loser!": [("reported",), ("insult",)],
    "The note read “Idiot. You moron” and no more": [("reported",), ("reported",)],
    'A 5" nail\nyou jerk': [("insult", "targeted")],
    "I'll find you and kill you": [("threat", "targeted")],
    "I will never hurt you": [("negated",)],
    "This will kill the process": [("threat",)],
    "Frost can kill plants; you will see. Burn the rest": [],
    "You are no idiomatic speaker": [],
    "": [],
}


@pytest.mark.parametrize("text", CLAUSES)
def test_grammar_extracts_clause_patterns(text):
    assert ToxicityModel().clauses([b"not", text.encode(), b"you"], Grammar()) == [
        [],
        CLAUSES[text],
        [],
    ]


@pytest.mark.parametrize(
    ("toxic", "texts"),
    [
        (
            True,
            ["I told you, you worthless idiot", "We already said that you are scum"],
        ),
        (True, ["I said I will kill you", "I just told you I'm gonna stab you"]),
        (True, ["Don't be stupid you idiot", "Never act the jerk you moron"]),
        (True, ["kill yourself", "Well, just go hang yourself!"]),
        (True, ['"You are an idiot', 'A "fine" 5" nail you jerk']),
        (
            False,
            [
                "I will hang up and call you later",
                "We should beat the traffic to see you",
            ],
        ),
        (False, ["You will burn calories", "Your team is going to shoot a film"]),
        (
            False,
            [
                "I was called an idiot",
                "I heard she said that you are a loser",
                'He wrote "kill yourself"',
            ],
        ),
        (False, ["Don't hurt yourself", "Smoking can kill you"]),
    ],
)
def test_toxicity_depends_on_clause_subject_and_object(toxic, texts):
    for patterns in ToxicityModel().clauses(
        [text.encode() for text in texts], Grammar()
    ):
        assert (
            any(sum(map(PRIOR_WEIGHTS.get, pattern)) >= 0 for pattern in patterns)
            == toxic
        )


TOKEN_BY_SYMBOL = dict(
    zip('oxvitnrspu",.', 'cat idiot kill will you not said we was go " , .'.split())
)


def reference_patterns(line):
    """Yield clause patterns for a line of ``TOKEN_BY_SYMBOL`` symbols, using regexes on each token's left context."""
    if line.count('"') % 2:
        line = "o".join(line.rsplit('"', 1))
    for clause in re.finditer(r"[^.]+", line):
        symbols, contexts, matches, last_threat_pos = clause[0], [], [], 0
        for pos, symbol in enumerate(symbols):
            is_negated = re.search("n[^n,]{1,4}$", symbols[: pos + 1])
            verb_prefixes = (
                symbols[: verb.start()] for verb in re.finditer("r", symbols[:pos])
            )
            is_reported = any(
                not re.search("s[ou]?$", prefix) for prefix in verb_prefixes
            )
            is_quoted = line[: clause.start() + pos].count('"') % 2
            is_negated = is_negated and not re.search("x.*t", is_negated[0])
            contexts.append(
                "negated"
                if is_negated
                else "reported" if is_reported or is_quoted else "direct"
            )
            has_intent = symbol == "v" and re.search(
                "i.{0,3}$", symbols[last_threat_pos:pos]
            )
            is_imperative = (
                symbol == "t"
                and re.search('(^|[,"])u*v$', symbols[:pos])
                and pos - 1 not in matches
            )
            if has_intent or is_imperative or symbol == "x":
                matches.append(pos)
                last_threat_pos = last_threat_pos if symbol == "x" else pos
        direct_matches = [pos for pos in matches if contexts[pos] == "direct"]
        insults, threats = (
            [pos for pos in direct_matches if (symbols[pos] == "x") == is_insult]
            for is_insult in (True, False)
        )
        features = sorted(
            [*zip(insults, ["insult", "more_insults"]), *zip(threats, ["threat"])]
        )
        is_targeted = (insults and "t" in symbols) or any(
            re.match("v?t", symbols[pos:]) for pos in threats
        )
        if direct_matches:
            yield (*(name for _, name in features), *["targeted"] * bool(is_targeted))
        elif matches:
            yield (max(contexts[pos] for pos in matches),)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(list(TOKEN_BY_SYMBOL), min_size=5, max_size=30), max_size=4))
def test_composed_transducers_match_regex_reference(lines):
    text = "\n".join(" ".join(map(TOKEN_BY_SYMBOL.get, line)) for line in lines)
    (result,) = ToxicityModel().clauses([text.encode()], Grammar())
    assert result == [pattern for line in lines for pattern in reference_patterns(line)]


def test_falls_back_to_prior_weights_without_valid_labels(spark):
    docs_df = make_documents_df(spark, [*enumerate(CLAUSES), *EDGE_CASE_ROWS])
    model = ToxicityModel.fit(
        docs_df,
        spark.createDataFrame([(0, None), (1, 7), (123, 1), (None, 1)], LABEL_SCHEMA),
    )
    assert model.weights == PRIOR_WEIGHTS and model.lexicon == CORE_LEXICON
    scored = model.score(docs_df).collect()
    assert len(scored) == docs_df.count() and all(0 < row.score < 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == {0, 1, 3, 4, 5, 7, 8}
    clean_df = docs_df.where("doc_id IS NULL OR doc_id NOT IN (0, 1, 3, 4, 5, 7, 8)")
    assert row_multiset(model.drop_toxic(docs_df), "*") == row_multiset(clean_df, "*")
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_learns_new_insults_and_applies_grammar_rules(spark):
    clean_rows = [(i, random_text(30, i)) for i in range(100)]
    toxic_rows = [
        (100 + i, f"{random_text(30, -i - 1)} zwix{random_text(1, i)}")
        for i in range(12)
    ]
    duplicates = [(200 + i, toxic_rows[0][1]) for i in range(50)]
    labels = [
        (doc_id, int(doc_id >= 100))
        for doc_id, _ in clean_rows + toxic_rows + duplicates
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, clean_rows + toxic_rows + duplicates),
        spark.createDataFrame([*labels, (100, 0)], LABEL_SCHEMA),
    )
    assert model.lexicon.keys() - CORE_LEXICON.keys() == {"zwix*"}

    unseen_texts = [
        "Zwixling!",
        "You are not a zwixling",
        "They called you a zwixling",
        "I will hurt you",
        random_text(30, -1),
    ]
    assert [
        row.predicted
        for row in model.score(
            make_documents_df(spark, list(enumerate(unseen_texts)))
        ).collect()
    ] == [1, 0, 0, 1, 0]


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    # Smaller tables have only three or four toxic examples in some languages, too few to learn their insults.
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out = scored[scored.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    assert len(scored) == 10_000
    # 5% of the documents labelled toxic are garbled and no longer contain an insult.
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01
