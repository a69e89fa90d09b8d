"""Tests for fact extraction, using synthetic breed histories with hand-labelled facts."""

import pytest

from studbook.prose import queries
from studbook.prose.facts import extract_facts
from tests.support import query_expected_rows

LONG_FILLER_PHRASE = "after " + "many long seasons of trial and " * 40 + "error"

# Each line holds a sentence followed by its expected facts as kind=value.
LABELLED_SENTENCES = f"""
The breed was developed in the 17th century. | era=in the 17th century
It was developed by Captain John Varley. | founders=Captain John Varley
They were bred to herd sheep on the high moors. | original_work=herd sheep on the high moors
The dog is descended from old mountain mastiffs. | ancestry=old mountain mastiffs
It is a cross between the Fen Collie and a wolfhound. | ancestry=Fen Collie | ancestry=wolfhound
It was never bred for fighting.
THE BREED WAS BRED FOR HUNTING BADGERS. | original_work=HUNTING BADGERS
it originated in the early 1800s | era=in the early 1800s
Originating in the Middle Ages, it guards farms still. | era=in the Middle Ages
Dr. Ada Holm created the breed in 1921. | founders=Dr. Ada Holm | era=in 1921
Coal miners bred these dogs to catch rats. | founders=Coal miners | original_work=catch rats
Its ancestors include water spaniels and pointers. | ancestry=water spaniels | ancestry=pointers
It was created by crossing setters with poodles. | ancestry=setters | ancestry=poodles
The line dates back to the Tudor era. | era=the Tudor era
It was originally used for pulling sledges. | original_work=pulling sledges
Today it is used for therapy work.
Once kept to guard sheep, it is now used for sport. | original_work=guard sheep
It was bred not for show but for work in the fields. | original_work=work in the fields
It wasn't developed by monks.
It descends from hounds, not from wolves. | ancestry=hounds
The story that it was bred by pirates is a myth.
The breed club was established in 1902 by Mr. Finch.
It was first shown in 1899.
It is often mistaken for a fox.
Its original job was to turn roasting spits. | original_work=turn roasting spits
It was bred, {LONG_FILLER_PHRASE}, by the grey friars. | founders=grey friars
The type emerged (so the old books say) around 1650. | era=around 1650
It was not bred to hunt, but it was kept to warn of thieves. | original_work=warn of thieves
Farmers developed it as a cattle herder. | founders=Farmers | original_work=cattle herder
It was bred to flush birds and to fetch them. | original_work=flush birds | original_work=fetch them
A descendant of the now-extinct Talbot, it has a fine nose. | ancestry=now-extinct Talbot
It arose in the mid-19th century; it was recognised in 1950. | era=in the mid-19th century
Fishermen relied on it to haul their nets. | original_work=haul their nets
Greyhound blood runs in its veins. | ancestry=Greyhound
It has been used for centuries to track deer. | original_work=track deer
There is no proof that it descends from jackals.
""".strip().split("\n")


@pytest.mark.parametrize("case", [str, str.upper, str.lower])
def test_recall_and_precision_on_hand_labelled_sentences(spark, case):
    sentences = [
        (n, case(line.split(" | ")[0])) for n, line in enumerate(LABELLED_SENTENCES)
    ]
    expected = {
        (n, f.lower())
        for n, line in enumerate(LABELLED_SENTENCES)
        for f in line.split(" | ")[1:]
    }
    facts_df = extract_facts(
        spark.createDataFrame(sentences, "n int, note string"), "note", ("n",)
    )
    actual = {
        (fact.n, f"{fact.fact}={fact.value}".lower()) for fact in facts_df.collect()
    }
    assert actual - expected == set()
    assert len(actual) >= 0.9 * len(expected), expected - actual


def test_distinguishes_later_events_from_breed_origin(spark):
    notes = [
        (1, "THE BREED WAS CROSSED WITH THE FEN SPANIEL IN 1962."),
        (
            2,
            "It was crossed with hill dogs from Varley in 1931. It descends from mastiffs.",
        ),
        (3, "Setters were crossed with poodles in 1850."),
        (4, "Numbers fell sharply after a long frost in 1933"),
    ]
    facts_df = extract_facts(
        spark.createDataFrame(notes, "n int, note string"), "note", ("n",)
    )
    assert sorted(map(tuple, facts_df.drop("evidence").collect())) == [
        (1, "outcross", "FEN SPANIEL", None, 1962, None),
        (2, "ancestry", "mastiffs", None, None, None),
        (2, "outcross", "hill dogs", "Varley", 1931, None),
        (3, "ancestry", "poodles", None, None, None),
        (4, "decline", "long frost", None, 1933, None),
    ]


def test_extracts_asserted_facts_and_skips_negated_ones(spark, sample_dir):
    facts = queries.note_fact_extraction(spark, sample_dir).collect()
    evidence = " ".join(fact.evidence.lower() for fact in facts)
    assert not any(
        cue in evidence for cue in ("never", "is false", "today", "club", "did not")
    )

    fact_pattern = "'(^|\\. )it (was (developed|first raised|bred to)|descends|is descended|dates back)'"
    notes = query_expected_rows(
        sample_dir,
        f"FROM history_notes WHERE regexp_matches(lower(note), {fact_pattern})",
    )
    assert notes and {note["note_id"] for note in notes} <= {
        fact.note_id for fact in facts
    }
