"""Cut words against a brute-force search of all windows."""

import random

from starloom.llm import repeats


def _expected(rows, window):
    split = lambda t: (t or "").encode().split()
    number = lambda i: -(1 << 63) if i is None else i
    least = {}
    for i, text in rows:
        words = split(text)
        for k in range(len(words) - window + 1):
            own = tuple(words[k: k + window])
            least[own] = min(least.get(own, number(i)), number(i))
    out = []
    for i, text in rows:
        words = split(text)
        cut = [False] * len(words)
        for k in range(len(words) - window + 1):
            if least[tuple(words[k: k + window])] < number(i):
                cut[k: k + window] = [True] * window
        kept = b" ".join(w for w, c in zip(words, cut) if not c).decode()
        out.append((str(i), text, kept, len(words), sum(cut)))
    return sorted(out, key=repr)


def test_matches_brute_force(docs_of):
    rng = random.Random(2)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 40))) for _ in range(12)]
    docs = docs_of(["  ".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(80)])
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for window in (7, 13):
        done = repeats.remove_repeats(docs, window)
        assert done.columns == ["doc_id", "text", "lang", "source", "score", "kept_text", "n_words", "n_removed"]
        cut = done.collect()
        found = [(str(r.doc_id), r.text, b" ".join(r.kept_text.encode().split()).decode(), r.n_words, r.n_removed) for r in cut]
        assert sorted(found, key=repr) == _expected(rows, window)
        assert all(r.kept_text == (r.text or "") for r in cut if not r.n_removed)


def test_what_stays_keeps_its_lines(docs_of):
    first = " ".join(f"w{i}" for i in range(13))
    lines = first.replace("w6 ", "w6\n\n")
    texts = [first, f" Title\n\n  own\tline {first}\n\nNext  line\n", f"{first}\nend", f"top\n\n{first}\n", f"a {lines} b", f"c {first} d", lines]
    docs = docs_of(texts).where("text like '%w0%'").dropDuplicates(["doc_id"])
    kept = [r.kept_text for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()]
    assert kept == [first, " Title\n\n  own\tline\n\nNext  line\n", "end", "top\n", "a\n\nb", "c d", ""]


def test_texts_are_cut_once_when_results_are_filtered(docs_of):
    cut = repeats.remove_repeats(docs_of([])).where("n_removed = 0 or kept_text <> ''")
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # one packs the texts, one cuts them


def test_no_rows(none_of):
    assert repeats.remove_repeats(none_of).count() == 0
