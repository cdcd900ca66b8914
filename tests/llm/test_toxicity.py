"""The insults and their obfuscated variants in this file are synthetic test data."""

import math
import random

import numpy as np
import pytest

from stayfold.llm.toxicity import (
    SEED_LEXICON,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
    toxicity_scores,
    load_training_labels,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    is_held_out,
    make_edge_case_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_normalizes_obfuscated_terms_and_ignores_allowlisted_phrases(spark):
    cases = {
        "You IDIOTS!!": ["idiot*"],
        "you 1d10t": ["idiot*"],
        "what a 1o$3r": ["loser"],
        "so $tup!d": ["stupid"],
        "worthle$$ tr@sh$$$": ["trash", "worthless"],
        "mоrоn in Cyrillic": ["moron*"],
        "“ｓｃｕｍ” and 𝐜𝐥𝐨𝐰𝐧": ["clown", "scum"],
        "pa\u200bthe\u00adtic": ["pathetic"],
        "just SHUT,\nup": ["shut up"],
        "closer to the scumble": [],
        "room 10532": [],
        "pond scum in the tr4sh can": [],
        "the trash can is for trash like you": ["trash"],
    }
    scores_df = score_toxicity(make_documents_df(spark, enumerate(cases)))
    assert collect_sorted_tuples(scores_df, "doc_id", "matched") == sort_rows(
        enumerate(cases.values())
    )


def test_scores_match_brute_force(spark):
    lexicon = {"bad": 1.0, "wor*": 0.5, "so bad": 2.0}
    rng = random.Random(0)
    vocabulary = "bad badge so not worse worst sword fine fine fine fine".split()
    word_lists = [rng.choices(vocabulary, k=n) for n in range(40)]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    actual = score_toxicity(docs_df, lexicon, ["not bad"]).orderBy("doc_id").collect()
    for words, row in zip(word_lists, actual, strict=True):
        bigrams = list(zip(words, words[1:]))
        total_weight = (
            words.count("bad")
            - bigrams.count(("not", "bad"))
            + 2 * bigrams.count(("so", "bad"))
        )
        total_weight += 0.5 * sum(word.startswith("wor") for word in words)
        expected = 1 - math.exp(-total_weight / math.sqrt(1 + len(words) / 200))
        assert (row.score, row.predicted) == (
            pytest.approx(expected),
            int(expected >= 0.5),
        )


def test_learns_toxic_stem_but_not_other_words_from_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 80)} grölk{'aeiou'[n % 5]}n und grölk{'stz'[n % 3]}"
        for n in range(12)
    ]
    toxic_texts += [f"{toxic_texts[0]} {'li' * 19} copy {n}" for n in range(30)]
    clean_texts = [f"{generate_text(100 + n, 80)} a jerk, a jerk" for n in range(100)]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    labels = table(
        spark, [*labels, labels[0], (None, 1), (50, None), (-1, 1)], LABEL_SCHEMA
    )
    lexicon = learn_lexicon(
        make_documents_df(
            spark, [*enumerate(toxic_texts + clean_texts), *make_edge_case_rows()]
        ),
        labels,
    )
    assert set(lexicon) - set(SEED_LEXICON) == {"grölk*"}
    assert "jerk" not in lexicon


@pytest.mark.parametrize("insult", ["you idiot " * 5, ""], ids=["known", "unknown"])
def test_learns_other_language_stem_despite_many_long_near_duplicates(spark, insult):
    long_text = generate_text(0, 2000)
    toxic_texts = [f"{long_text} {insult} copy {n}" for n in range(300)]
    toxic_texts += [
        f"{generate_text(n, 80)} grölk{'aeiou'[n % 5]}n grölk{'stz'[n % 3]}"
        for n in range(1, 13)
    ]
    clean_texts = [
        f"{generate_text(100 + n, 80)} {'grölkunde' * (n < 3)}" for n in range(100)
    ]
    docs_df = make_documents_df(spark, enumerate(toxic_texts + clean_texts))
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    lexicon = learn_lexicon(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert "grölk*" in lexicon and len(set(lexicon) - set(SEED_LEXICON)) == (
        1 if insult else 2
    )
    assert drop_toxic(docs_df, lexicon).filter(f"doc_id < {len(toxic_texts)}").isEmpty()


def test_learned_lexicon_size_can_exceed_max_candidates(spark):
    toxic_words = ["blarg", "fnork", "snerp"]
    docs_df = make_documents_df(
        spark,
        enumerate(f"{word} {n}" for word in [*toxic_words, "fine"] for n in range(5)),
    )
    labels_df = table(spark, [(n, int(n < 15)) for n in range(20)], LABEL_SCHEMA)
    assert set(learn_lexicon(docs_df, labels_df, seed={}, max_candidates=1)) == set(
        toxic_words
    )


def test_edge_case_rows_are_non_toxic_and_rows_are_scored_independently(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (None, "you moron"), (-7, "you idiot")]
    )
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == sort_rows(make_edge_case_rows())
    assert set(
        collect_sorted_tuples(score_toxicity(filtered_df), "score", "predicted")
    ) == {(0.0, 0)}
    assert (
        score_toxicity(docs_df, {}, []).filter("score = 0").count() == docs_df.count()
    )


def test_empty_input_returns_seed_lexicon_and_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert learn_lexicon(empty_df, table(spark, [], LABEL_SCHEMA)) == SEED_LEXICON
    assert score_toxicity(empty_df).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, medium_data):
    scores = {row.doc_id: row for row in toxicity_scores(spark, medium_data).collect()}
    assert all(row.held_out == is_held_out(doc_id, 5) for doc_id, row in scores.items())
    train_labels = load_training_labels(spark, medium_data).collect()
    assert not any(scores[label.doc_id].held_out for label in train_labels)
    held_out_labels = [
        row for row in stored(medium_data, "labels") if scores[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], scores[row["doc_id"]].predicted) for row in held_out_labels]
    ).T
    assert (y_true == y_pred).mean() > 0.94 and y_pred[y_true == 1].mean() > 0.7
