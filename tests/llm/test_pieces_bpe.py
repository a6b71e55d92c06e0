from __future__ import annotations

import os
import random
from hashlib import sha256
from weakref import ref

import numpy as np
import pytest
import sentencepiece

from caskbook.llm import training_order
from caskbook.llm.cluster import kept
from caskbook.llm.pieces_bpe import PieceCodec, codec, decoded, encoded, read_model, tokenised
from caskbook.llm.training_order import RECORD_END, SEQUENCE_TOKENS, permuted, write_training_order


@pytest.fixture(scope="module")
def model():
    return read_model(os.environ["TOKENIZER_DIR"])


def test_ids_and_texts_equal_those_of_the_library(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), codec(model)
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCTHE   \n\t.,'-0123456789éüß▁日本語　🙂\x00"
    texts = ["", " ", "a", "  a  b ", "a" * 3000, " " * 500, "\n\n x"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.choice([2, 9, 70]))) for _ in range(400)]
    texts += ["".join(rng.choice(own.pieces[300:]) for _ in range(9)).replace("▁", " ") for _ in range(200)]
    for text in texts:
        ids = library.encode(text)
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids), text


@pytest.mark.parametrize("cut_at_signs", [True, False])
def test_texts_encoded_together_equal_those_of_the_library(model, cut_at_signs):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    own.cut_at_signs = cut_at_signs
    rng = random.Random(6)
    letters = "abcdefghijklmnoprstuABCTHE   \n\t.,'-_0123456789²¼éüßא▁日本語　🙂\x00"
    texts = ["", "", " ", "▁", "a", "  a  b ", "", "a" * 3000, "x ", " x", "\n\n x"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.choice([0, 2, 9, 70]))) for _ in range(600)] + [""]
    assert [ids.tolist() for ids in own.encode_texts(texts)] == library.encode(texts)
    assert [ids.tolist() for ids in own.encode_texts(["", ""])] == [[], []]
    assert own.encode_texts([]) == []


def test_a_segment_of_many_texts_is_looked_up_once(model):
    asked = []

    class Asked(dict):
        def __missing__(self, segment):
            asked.append(segment)
            return np.array([len(segment)], dtype=np.int32).tobytes()

    own = PieceCodec(model)
    own.recent = Asked()
    assert [ids.tolist() for ids in own.encode_texts(["one two one", "two, one"] * 50)] == [[4, 4, 4], [4, 1, 4]] * 50
    assert sorted(asked) == [",", "▁one", "▁two"]


def test_a_replaced_codec_is_freed(model):
    own = codec(model)
    assert own.decode(own.encode("The quick brown fox")) == "The quick brown fox"
    left = ref(own)
    del own
    kept("another table", list)
    assert left() is None


def test_round_trip_in_columns(spark, model):
    rows = spark.createDataFrame([("The quick brown fox",), (None,), ("",)], "text string").select(encoded("text", model).alias("ids"))
    assert [r[0] for r in rows.select(decoded("ids", model)).collect()] == ["The quick brown fox", "", ""]


def test_permutation_gives_every_slot_once():
    for total in [*range(1, 40), 1000, 4097]:
        assert sorted(permuted(np.arange(total), total, 7)) == list(range(total))


def test_sequences_are_found_at_their_offsets(spark, model, tmp_path):
    texts = ["one two three " * 400, None, "short", ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = write_training_order(documents, model, str(tmp_path / "shards")).collect()
    slots = {p.slot for p in places}
    assert slots == set(range(len(slots)))
    (name,) = (tmp_path / "shards" / "shard=0").glob("part-*")
    content, own = name.read_bytes(), codec(model)
    assert len(content) == len(slots) * (2 * SEQUENCE_TOKENS + len(RECORD_END))
    # No token is in two places, and all that no text owns is padding.
    owned = np.zeros(len(content), dtype=int)
    for p in places:
        owned[p.byte_offset : p.byte_offset + 2 * p.n_tokens] += 1
    assert owned.max() == 1 and not np.frombuffer(content, np.uint8)[owned == 0].any()
    for doc_id, text in enumerate(texts):
        parts = sorted((p for p in places if p.doc_id == doc_id), key=lambda p: p.part)
        ids = [i for p in parts for i in np.frombuffer(content, "<u2", p.n_tokens, p.byte_offset).tolist()]
        assert ids == [*own.encode(text or ""), 2]


def test_shards_are_whole_and_leave_no_shuffled_tokens(spark, model, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD_ROWS", 4)
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: sum(f.length() for f in map(manager.getAllFiles().apply, range(manager.getAllFiles().size())) if f.getName().startswith("shuffle_"))
    documents = spark.range(20).selectExpr("id as doc_id", "array_join(transform(sequence(1, 50), x -> sha2(concat(id, ' ', x), 256)), ' ') as text")
    before = shuffled()
    places = write_training_order(documents, model, str(tmp_path / "shards")).collect()
    # What is left are the counts of the tasks.
    assert shuffled() - before < 10_000
    total, record = len({p.slot for p in places}), 2 * SEQUENCE_TOKENS + len(RECORD_END)
    assert total > 40
    files = {s: [f.read_bytes() for f in (tmp_path / "shards" / f"shard={s}").glob("part-*")] for s in range(-(-total // 4))}
    assert [[len(f) for f in found] for found in files.values()] == [[min(4, total - 4 * s) * record] for s in files]
    own = codec(model)
    for doc_id, text in documents.collect():
        parts = sorted((p for p in places if p.doc_id == doc_id), key=lambda p: p.part)
        ids = [i for p in parts for i in np.frombuffer(files[p.shard][0], "<u2", p.n_tokens, p.byte_offset).tolist()]
        assert ids == [*own.encode(text), 2]


def test_an_empty_table_has_no_sequence(spark, model, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert write_training_order(documents, model, str(tmp_path / "none")).collect() == []


def test_ids_of_whole_documents(spark, model):
    texts = ["The quick brown fox", None, "", "x y " * 2_000_000]
    rows = tokenised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    own = codec(model)
    assert {r.doc_id: r.ids for r in rows} == {i: own.encode(text or "") for i, text in enumerate(texts)}
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: sha256((text or "").encode()).hexdigest() for i, text in enumerate(texts)}
