"""Running word counts over several ranges of documents, with the counters beside them."""

from collections import Counter

from tidepool.plans.documents import DOC_RANGE, running_word_count


def test_running_counts_go_on_over_ranges_and_are_counted(spark):
    texts = {0: "a B-a", 1: None, 2: "", DOC_RANGE: " É a, c.", DOC_RANGE + 1: "b_1 b", 5 * DOC_RANGE: "a c\na"}
    result, documents, words = running_word_count(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    seen, want = Counter(), []
    for doc, cut in [(0, "a b a"), (DOC_RANGE, "a c"), (DOC_RANGE + 1, "b_1 b"), (5 * DOC_RANGE, "a c a")]:
        for position, word in enumerate(cut.split(), 1):
            seen[word] += 1
            want.append((doc, position, word, seen[word]))
    assert sorted(map(tuple, result.collect())) == want
    assert (documents.get, words.get) == ({"documents": 6}, {"words": 10})
