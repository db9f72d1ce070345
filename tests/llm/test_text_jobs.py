"""Each text job against a plain Python version of what it promises, over a clean and a dirty table."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece

from trendrank.llm import queries

FOLDERS = ["sf0.001", "odd"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def bag(rows):
    return Counter(map(tuple, rows))


def in_fold(doc_id, folds, which):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == which


def lowered(text):
    return text.encode().lower().decode()


def test_fixed_secret_patterns(spark, folder, documents):
    def spans(text):
        found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    want = []
    for doc_id, text in documents:
        own = spans(text)
        kinds = Counter(s[2] for s in own)
        want.append((doc_id, kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in own).encode()).hexdigest()))
    got = queries.secrets_in_documents(spark, folder)
    assert bag(got.select(got.columns[:5]).collect()) == bag(want)


def brute_groups(documents, words, percent):
    sets = []
    for _, text in documents:
        tokens = WORD.findall(lowered(text))
        sets.append({tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set())
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    having = defaultdict(list)
    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in having[s])
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                root[find(i)] = find(j)
        for s in own:
            having[s].append(i)
    least = {}
    for i, (doc_id, _) in enumerate(documents):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(d, len(sets[i]), least.get(find(i), d) if sets[i] else d) for i, (d, _) in enumerate(documents)]


def test_near_duplicate_groups(spark, folder, documents):
    assert bag(queries.near_duplicate_documents(spark, folder).collect()) == bag(brute_groups(documents, 4, 85))


def test_encoding_matches_the_library(spark, folder, documents):
    library = sentencepiece.SentencePieceProcessor(model_proto=queries.tokenizer_model())
    want = []
    for doc_id, text in documents:
        ids = library.encode(text, add_bos=True, add_eos=True)
        want.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert bag(queries.encoded_documents(spark, folder).collect()) == bag(want)


def test_quality_measures(spark, folder, documents):
    want = []
    for doc_id, text in documents:
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        n = len(words)
        want.append((doc_id, n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n))
    got = queries.document_quality(spark, folder)
    assert bag(got.select(got.columns[:7]).collect()) == bag(want)
    assert got.where("base_failed and kept").isEmpty()


def test_word_model_scores(spark, folder, documents):
    tokens = [[*WORD.findall(lowered(text)), None] for _, text in documents]
    counts = Counter(t for (d, _), own in zip(documents, tokens) if not in_fold(d, 7, 2) for t in own)
    n, v = sum(counts.values()), len(counts)
    want = sorted(((d if d is not None else -1), len(own), sum(t in counts for t in own), n, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)) for (d, _), own in zip(documents, tokens))
    got = sorted(((r["doc_id"] if r["doc_id"] is not None else -1), r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in queries.language_model_scores(spark, folder).collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want], rel=1e-9)


def test_benchmark_leaks(spark, folder, documents):
    def shingles(text):
        words = re.sub(r"[^0-9a-z\u0080-\U0010ffff]+", " ", lowered(text)).split(" ")
        words = [w for w in words if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    items = [(r["item_id"], shingles(r["text"] or "")) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = []
    for doc_id, text in documents:
        own = shingles(text)
        want += [(doc_id, item) for item, s in items if s and len(s & own) >= 0.8 * len(s)]
    assert bag(queries.benchmark_leaks(spark, folder).select("doc_id", "item_id").collect()) == bag(want)


def test_learnt_jobs_return_every_document(spark, folder, documents):
    ids = bag((d,) for d, _ in documents)
    for job in (queries.toxicity_scores, queries.document_languages):
        got = job(spark, folder)
        assert bag(got.select("doc_id").collect()) == ids
        assert got.where("score is null or score < 0 or score > 1").isEmpty()


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    languages = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert languages.where("lang_pred = lang").count() >= 0.97 * languages.count()


def test_toxic_texts_are_found(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(labels[r["doc_id"]], r["predicted"]) for r in queries.toxicity_scores(spark, folder).where("held_out").collect() if r["doc_id"] in labels]
    found, false_alarms = ([p for toxic, p in held if toxic == label] for label in (1, 0))
    # About a sixth of the texts labelled toxic have nothing that others don't have as well.
    assert sum(found) >= 0.75 * len(found) and sum(false_alarms) <= 0.01 * len(false_alarms)
