"""Planted questions, exact and re-parameterised, among made-up documents."""

from chairside.llm import leaks

QUESTION = ("A farmer called Tom sells 12 kg of apples to a neighbour, and later Tom gives away 5 more; "
            "how many apples does the neighbour of Tom hold when the day is over")
PADDING = "Nothing in this text has to do with fruit or with farms at all. "


def test_exact_and_changed_copies(spark):
    changed = QUESTION.replace("Tom", "Anna").replace("12 kg", "7 lb").replace("5 more", "31 more")
    mixed = QUESTION.replace("called Tom", "called Anna").replace("12", "8").replace("later Tom", "later Peter")
    docs = spark.createDataFrame(
        [(1, PADDING + QUESTION + " " + PADDING, 1), (2, PADDING + changed, 2), (3, PADDING + mixed, 3), (4, PADDING * 9, 4),
         (5, QUESTION[:60], 5), (6, None, 6), (7, "", 7), (8, QUESTION.lower().replace("tom", "Tom"), 8),
         (None, QUESTION, 9), (9, PADDING * 20000 + QUESTION, 9), (9, PADDING * 20000 + QUESTION, 9)],
        "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, QUESTION, 0), (2, "too short", 0), (3, None, 0), (4, QUESTION, 0)],
                                      "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(d, i) for d in (1, 2, 8, 9) for i in (1, 4)}
    assert found[1, 1].share == 1.0 and found[2, 1].consistency == 1.0


def test_names_at_sentence_starts_letter_case_and_written_numbers(spark):
    story = ("Tom buys 12 kg of apples at the market. Tom gives 5 of them to a friend. Tom eats 2 on the way. "
             "How many apples does Tom have left")
    prices = "A shop sold 900 lamps and then 450 more; how many lamps did it sell in all"
    texts = [story.replace("Tom", "Anna"), QUESTION.lower(), QUESTION.upper(), story.upper(),
             prices.replace("900", "1,200").replace("450", "2.5")]
    docs = spark.createDataFrame([(i, PADDING + t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, story), (2, QUESTION), (3, prices)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1), (1, 2), (2, 2), (3, 1), (4, 3)}


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    full = spark.createDataFrame([(1, QUESTION)], docs)
    assert leaks.find_leaks(full, spark.createDataFrame([], items)).count() == 0
    assert leaks.find_leaks(full.limit(0), spark.createDataFrame([(1, QUESTION)], items)).count() == 0
