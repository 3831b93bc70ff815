"""Text measures against a brute-force version, and the adaptive verdict."""

import random
import re

from voltarc.llm.quality import judge_quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark):
    r = random.Random(3)
    texts = ["".join(r.choice(["a", "é€", "# ", " ", "\n", "one two\n", "x|y\t"]) for _ in range(r.randint(0, 120))) for _ in range(80)]
    texts += [None, "", " \n\n", texts[0], "<>\r\n<>\r\n", "a b c d e\n" * 3000]
    rows = [(k, x, r.choice(["en", None]), r.choice(["s", "t", None])) for k, x in enumerate(texts)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows)
    for x in judged:
        if x.doc_id < len(texts) - 1:
            assert tuple(x)[1:7] == counts(texts[x.doc_id])
        assert x.base_failed == (x.n_words < 10 or 100 * x.n_repeat_words > 20 * x.n_words) and not (x.base_failed and x.kept)


def test_outliers_of_a_group_fail_and_usual_texts_pass(spark):
    r = random.Random(4)
    text = lambda end: " ".join(str(r.random())[2:8] + end for _ in range(40))
    rows = [(k, text(""), "en", "plain") for k in range(150)] + [(k, text("***"), "en", "plain") for k in range(150, 155)]
    rows += [(k, text("**"), "en", "marked") for k in range(200, 350)]  # symbols are usual there
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(x.doc_id for x in judged.where("not kept").collect()) == [*range(150, 155)]
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_moderate_symbol_noise_fails_where_symbols_are_rare(spark):
    r = random.Random(5)
    text = lambda marked: " ".join(str(r.random())[2:8] + "|" * (k < marked) for k in range(40))
    rows = [(k, text(0), "en", "plain") for k in range(150)] + [(k, text(16), "en", "plain") for k in range(150, 158)] + [(158, text(1), "en", "plain")]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(x.doc_id for x in judged.where("not kept").collect()) == [*range(150, 158)]
