"""Each stage of the corpus pipeline on odd rows.  All texts, names and credentials are made up for the tests."""

import struct
from random import Random

import pytest
import sentencepiece

import corpus_pipeline as stages
from trendrank.llm.queries import tokenizer_model

SCHEMA = "doc_id bigint, text string, key string, node int, score double, n_chars bigint"


def prose(seed, n=40):
    make = Random(seed)
    return " ".join("".join(make.choice("aeiou") + make.choice("bcdfglmnprst") for _ in range(make.randint(1, 4))) for _ in range(n))


def table(spark, rows):
    """Documents with further columns named like the stages' own."""
    return spark.createDataFrame([(i, text, "k", 1, 0.5, None if text is None else len(text)) for i, text in rows], SCHEMA)


def kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)


ODD = [(1, None), (2, ""), (None, None), (None, "no id"), (3, "x" * 100_000), (4, " \n ")]


def test_toxic_documents_go(spark, tmp_path):
    docs = [(i, prose(i) + (" you stupid clown" if i % 3 == 0 else "")) for i in range(10, 300)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in docs[:250]] + [(None, 1), (11, None)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = stages.drop_toxic(spark, table(spark, docs + ODD), str(tmp_path))
    assert found.columns == table(spark, []).columns
    assert kept(found) == sorted([d for d in docs if d[0] % 3] + ODD, key=repr)
    assert kept(stages.drop_toxic(spark, table(spark, []), str(tmp_path))) == []


def test_one_of_each_group_of_near_copies_stays(spark):
    text, other = prose(1, 200), prose(2, 200)
    near = text.replace(text.split()[100], "changed")
    # Id 6 stands for two texts, one of them a copy; id 9 is there twice.
    rows = [(5, text), (6, text), (6, other), (7, near), (8, text), (9, prose(3)), (9, prose(3))]
    found = stages.drop_near_copies(spark, table(spark, rows + ODD), "")
    assert found.columns == table(spark, []).columns
    assert kept(found) == sorted([(5, text), (6, other), (9, prose(3)), *ODD], key=repr)
    assert kept(stages.drop_near_copies(spark, table(spark, []), "")) == []


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = prose(4, 30)
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = [(5, f"{prose(5, 500)} {item} {prose(6)}"), (6, prose(7, 500)), (6, item)]
    found = stages.drop_benchmark(spark, table(spark, docs + ODD), str(tmp_path))
    assert found.columns == table(spark, []).columns
    left = kept(found)
    assert (5, docs[0][1]) not in left and set(ODD) - {(None, None)} <= set(left)
    assert kept(stages.drop_benchmark(spark, table(spark, []), str(tmp_path))) == []


def test_secrets_are_blacked_out(spark):
    docs = [(5, f"{prose(8)} password = hunter2hunter2 {prose(9)}"), (6, prose(10))]
    found = stages.black_out_secrets(spark, table(spark, docs + ODD), "")
    rows = {(r["doc_id"], r["text"]): r["n_chars"] for r in found.collect()}
    assert found.columns == table(spark, []).columns and len(rows) == len(docs + ODD)
    assert all("hunter2" not in (text or "") and n == (None if text is None else len(text)) for (_, text), n in rows.items())
    assert {(6, prose(10)), *ODD} <= set(rows)
    assert kept(stages.black_out_secrets(spark, table(spark, []), "")) == []


def test_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_model())
    found = stages.encode(spark, table(spark, [(5, prose(11)), *ODD]), "").collect()
    want = [[library.bos_id(), *library.encode(text or ""), library.eos_id()] for _, text in [(5, prose(11)), *ODD]]
    assert sorted(struct.unpack(f"<{r['n_tokens']}I", r["ids"]) for r in found) == sorted(map(tuple, want))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_pipeline(spark, data_dir, folder):
    before = {r[0] for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id").collect()}
    after = {r[0] for r in stages.run(spark, f"{data_dir}/{folder}").select("doc_id").collect()}
    assert after < before and len(after) > 0.5 * len(before)
