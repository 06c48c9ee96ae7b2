"""Corpus tools against plain versions, exact round trips and held-out labels.

All texts here are made up for the tests, personal data and credentials included.
"""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventflow.llm import (bit_slices, katz, packing, pseudonyms, quality, shards, similar, token_files, tokens,
                           tree_bpe, url_lists)
from eventflow.llm.scratch import StepTables

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "two words", "a   b  c", "<|endoftext|> x", "don't STOP　 now",
             "x" * 5000, "é ΣΟΦΟΣ \U0001f600", "12 34,,; 's\x1cend"]


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(25, 90))) for _ in range(count)]


def documents(spark, texts):
    """Documents with an extra column whose name the tools use themselves."""
    return spark.createDataFrame([(k, text, "kept") for k, text in enumerate(texts)], "doc_id long, text string, word string")


def with_copies() -> list[str | None]:
    rng, texts = random.Random(2), made_up_texts(30)
    for text in texts[:12]:
        for edits in (0, 1, 2, 5):
            words = text.split()
            for place in rng.sample(range(len(words)), edits):
                words[place] = "changed"
            texts.append(" ".join(words))
    return texts + ODD_TEXTS + ODD_TEXTS


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_match_brute_force(spark, words, percent):
    texts = with_copies()
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, first in enumerate(sets):
            for b, second in enumerate(sets):
                if first and second and 100 * len(first & second) >= percent * len(first | second):
                    group[a] = group[b] = min(group[a], group[b])
    rows = similar.similar_documents(documents(spark, texts), similar.Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 4)
    monkeypatch.setattr(similar, "SHORT_LIST", 2)
    base = made_up_texts(1)[0]
    texts = [f"{base} tail{k}" for k in range(25)]
    rows = similar.similar_documents(documents(spark, texts), similar.Similarity(3, 90)).collect()
    assert {r.component_id for r in rows} == {0}


def test_one_of_each_group_stays(spark):
    texts = made_up_texts(3)
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[1]), (None, texts[2]), (5, None), (6, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(r.doc_id for r in similar.keep_one_of_each(frame).collect()) == Counter([1, 3, None, 5, 6])


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (300, 8)).round(2)
    vectors[100:180] = vectors[100]  # ties
    rows = [(k, v) for k, v in enumerate(vectors.tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = bit_slices.usable_vectors(frame)
    result = bit_slices.top_inner_products(found, found.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    for query in range(0, 300, 50):
        best = sorted((-int(whole[query] @ whole[k]), k) for k in range(300) if k != query)[:10]
        assert sorted((r["rank"], r.vec_id, r.score) for r in result if r.query_id == query) == [
            (place + 1, k, -score) for place, (score, k) in enumerate(best)]


def test_queries_form_few_groups(spark):
    assert bit_slices.query_groups(0, 1, 8) == bit_slices.query_groups(64, 1, 8) == 1
    assert bit_slices.query_groups(1000, 2, 8) == 8
    # Each group takes a copy of the index, so it does not grow with the tasks of a large one.
    assert bit_slices.query_groups(50_000, 153, 1000) == 14
    none = bit_slices.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert bit_slices.top_inner_products(none, none).count() == 0


def test_large_components_take_part_or_fail(spark):
    def best(*vectors):
        frame = spark.createDataFrame(list(enumerate(map(list, vectors))), "vec_id long, embedding array<double>")
        found = bit_slices.usable_vectors(frame)
        return [(r.vec_id, r.score) for r in bit_slices.top_inner_products(found, found.where("vec_id = 1")).orderBy("rank").collect()]

    assert best((2.0 ** 31, 0.0), (1.0, 0.0), (0.5, 1.0)) == [(0, 2 ** 51), (2, 2 ** 19)]
    with pytest.raises(Exception, match="does not fit a long"):
        best((2.0 ** 31, 0.0), (2.0 ** 31, 0.0))
    with pytest.raises(Exception, match="too large"):
        best((2.0 ** 60, 0.0), (1.0, 0.0))


def test_block_coder_round_trip():
    rng = np.random.default_rng(4)
    ids = np.minimum(rng.geometric(0.01, 700_000), 5000).astype(np.uint32)
    coder = token_files.BlockCoder(token_files.scaled_frequencies(np.bincount(ids)))
    block = coder.encode(ids)
    assert len(block) < 1.3 * len(ids)
    assert np.array_equal(coder.decode(block), ids)
    step = token_files.LANES * token_files.CHECKPOINT
    assert np.array_equal(coder.decode_section(block, 2), ids[2 * step:3 * step])
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block[:-40] + bytes([block[-40] ^ 255]) + block[-39:])
    assert len(coder.decode(coder.encode(ids[:0]))) == 0


def test_token_files_hold_the_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokens.tokenizer_folder(), "byte_bpe_50k.json")
    texts = ODD_TEXTS + made_up_texts(20)
    ids = token_files.token_ids(documents(spark, texts), path, end_id=2)
    token_files.write_token_files(ids, str(tmp_path / "files"))
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect())
    for row, text in zip(rows, texts, strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)


def test_exchange_empties_bins():
    rng = random.Random(5)
    lengths = [rng.randint(100, 700) for _ in range(300)]
    bins = packing.exchange([[item] for item in range(300)], lengths, 2048)
    assert sorted(item for items in bins for item in items) == list(range(300))
    assert max(sum(lengths[item] for item in items) for items in bins) <= 2048
    assert len(bins) <= -(-sum(lengths) // 2048) + 1


def test_one_long_piece_makes_room_for_two():
    lengths = [4, 8, 4, 13, 10, 3, 5, 11]
    bins = packing.exchange(packing.best_fit(lengths, 20), lengths, 20)
    assert sorted(item for items in bins for item in items) == list(range(8))
    assert [sum(lengths[item] for item in items) <= 20 for items in bins] == [True] * 3


def test_packing_is_gapless():
    rng = random.Random(5)
    lengths = [rng.randint(600, 1400) for _ in range(2000)]
    name, offset, filled = packing.pack_group(lengths, 2048)
    places = sorted(zip(name.tolist(), offset.tolist(), lengths))
    for (bin_a, at, length), (bin_b, following, _) in zip(places, places[1:]):
        assert following == (at + length if bin_a == bin_b else 0)
    assert filled.max() <= 2048


def test_packed_documents_keep_every_piece(spark):
    texts = ODD_TEXTS + [" ".join(made_up_texts(60))] + made_up_texts(40)
    rows = packing.pack_documents(documents(spark, texts)).collect()
    pieces = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == pieces.get(row.doc_id, 0)
        pieces[row.doc_id] = row.start + row.length
    assert pieces.keys() == set(range(len(texts)))
    assert len({r.sequence_id for r in rows}) == -(-sum(pieces.values()) // packing.SEQUENCE)


def test_tree_encoding_equals_encoding_at_once():
    codec = tree_bpe.TreeCodec(os.path.join(tokens.tokenizer_folder(), "byte_bpe_multi_50k.tiktoken"), leaf=5, window=2)
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("ab  \n\tZ'sé1２,!. 　\x1c\x85漢\U0001f600", k=rng.randint(0, 60)))
        ids = codec.encode(text)
        assert ids == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoding_digests_match_the_library(spark):
    path = os.path.join(tokens.tokenizer_folder(), "byte_bpe_multi_50k.tiktoken")
    codec = tree_bpe.TreeCodec(path)
    long = "".join(random.Random(4).choices(["word ", "größe", "  ", "\n", "12", "漢字", "'s "], k=5000))
    texts = [long, long[:700] * 2, "x" * 3000, "short", "", None]
    rows = {r.doc_id: r for r in tree_bpe.encoding_digests(documents(spark, texts), path).collect()}
    for doc_id, text in enumerate(texts):
        ids = codec.encoding.encode_ordinary(text or "")
        assert tuple(rows[doc_id])[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                           hashlib.sha256((text or "").encode()).hexdigest())
    assert tree_bpe.encoding_digests(documents(spark, []), path).count() == 0


def test_quality_counts_and_held_out_accuracy(spark):
    good = made_up_texts(160)
    bad = [" ".join(word.upper() + "###" for word in text.split()) for text in made_up_texts(160, seed=9)]
    frame = documents(spark, good + bad + ODD_TEXTS + ["same line here\n" * 9])
    labels = spark.createDataFrame([(k, int(k < 160)) for k in range(0, 320, 2)] + [(1, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.quality_report(frame, quality.train_classifier(frame, labels)).collect()}
    unseen = range(1, 320, 2)
    assert sum(rows[k].kept == (k < 160) for k in unseen) >= 0.98 * len(unseen)
    last = rows[331]
    assert (last.n_words, last.n_dup_lines, last.n_repeat_words, last.base_failed) == (27, 8, 27, True)
    for k, text in enumerate(ODD_TEXTS, 320):
        words = WORD.findall(text or "")
        assert (rows[k].n_words, rows[k].word_chars, rows[k].kept) == (len(words), sum(map(len, words)), False)


def test_scores_match_brute_force(spark, monkeypatch):
    """The probabilities of all words after any other, unknown words as one, add up to 1 and give the scores."""
    monkeypatch.setattr(katz, "SENT_SHARE", 3e-3)  # some words and pairs are sent, others asked for
    texts = made_up_texts(150) + ODD_TEXTS * 2
    texts += [texts[0], "of " * 300]
    lists = [WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None] for text in texts]
    words = Counter(word for words in lists for word in words)
    pairs = Counter(pair for words in lists for pair in zip([None, *words], words))
    total = sum(words.values())

    def factors(counts):
        return katz.good_turing(np.array([sum(n == r for n in counts.values()) for r in range(1, katz.DISCOUNTED + 2)]))

    def discounted(n, factors):
        return n * (factors[n] if n <= katz.DISCOUNTED else 1)

    alone = {word: discounted(n, factors(words)) / total for word, n in words.items()}
    unknown = 1 - sum(alone.values())
    after = {word: {} for word in words}
    for (before, word), n in pairs.items():
        after[before][word] = discounted(n, factors(pairs)) / words[before]
    backoff = {}
    for before, known in after.items():
        taken = sum(known.values())
        most = 1 - 0.5 / words[before]
        known.update({word: p * min(1, most / taken) for word, p in known.items()})
        backoff[before] = (1 - sum(known.values())) / (1 - sum(alone[word] for word in known))

    def probability(before, word):
        return after.get(before, {}).get(word, alone.get(word, unknown) * backoff.get(before, 1))

    assert all(sum(probability(before, word) for word in [*words, "never seen"]) == pytest.approx(1)
               for before in list(words)[:50])
    new = ["never seen words", "of never of of"]
    frame = documents(spark, texts + new)
    rows = {r.doc_id: r for r in katz.score_documents(frame, katz.train(documents(spark, texts))).collect()}
    assert len(rows) == len(texts + new)
    for k, found in enumerate(lists + [[*text.split(), None] for text in new]):
        assert (rows[k].n_tokens, rows[k].n_known) == (len(found), sum(word in words for word in found))
        assert rows[k].score == pytest.approx(sum(np.log10(probability(*pair)) for pair in zip([None, *found], found)))
        assert rows[k].base_score == pytest.approx(
            sum(np.log10((words[word] + 1) / (total + len(words) + 1)) for word in found))


def test_scoring_leaves_no_tables_of_words_and_pairs(spark, tmp_path):
    """Word pairs take more room than the texts, so their tables must go once texts are scored."""
    root = spark.conf.get("spark.checkpoint.dir")
    kept = set(glob.glob(f"{root}/*/*"))
    documents(spark, made_up_texts(40)).write.parquet(f"{tmp_path}/documents.parquet")
    assert katz.document_scores(spark, str(tmp_path)).count() == 40
    left = set(glob.glob(f"{root}/*/*")) - kept
    assert left and all(os.path.basename(os.path.dirname(folder)).startswith("text_sums") for folder in left)


def test_counting_and_scoring_take_little_memory(spark):
    """Python workers share their machine's memory with Spark, so they hold a small part of the texts at a time."""
    words = pa.record_batch([pa.array(["some plain words " * 250] * 4000)], ["text"])
    tracemalloc.start()
    try:
        parts = [len(tokens) for tokens, _, _ in katz.gathered(iter([words]))]
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
    assert sum(parts) == 4000 * 751 and max(parts) < 2e6

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    found = [r.size for r in StepTables(spark).write(texts.mapInArrow(sizes, "size long"), "batch_sizes").collect()]
    assert sum(found) > 30e6 and max(found) < 10e6


def test_answers_take_one_row_for_each_chunk_of_texts():
    """A row for each text and bucket would make their number grow much faster than the corpus."""
    keys, texts = np.arange(4, dtype=np.uint64), np.array([0, 1, 2, 2, 0], np.uint8)
    text = {"doc_id": 5, "text_hash": 6, "n_tokens": 2, "n_known": 1.0, "base_score": 0.5, "score": 0.25}
    asked = pa.table({"first": [0], "keys": [keys.tobytes()], "sizes": [np.array([1, 1, 1, 2], np.uint32).tobytes()],
                      "texts": [texts.tobytes()], "documents": [[text] * 3]})
    answers = katz.answer(asked, pa.table({"key": [0, 3], "n": [9, 0], "score": [1.0, 2.0]}))
    assert answers.num_rows == 1
    totals = katz.text_totals(answers)
    assert totals["n_known"].to_pylist() == [2, 1, 1] and totals["score"].to_pylist() == [3.25, 0.25, 2.25]


def test_pair_hashes_equal_those_of_tables(spark):
    values = np.array([0, 1, 2 ** 40, 2 ** 63 + 5, 2 ** 64 - 1], np.uint64)
    pairs = spark.createDataFrame(list(zip(values.view(np.int64).tolist(), values[::-1].view(np.int64).tolist())), "a long, b long")
    assert [r[0] for r in pairs.select(F.xxhash64("a", "b")).collect()] == katz.pair_hashes(values, values[::-1]).view(np.int64).tolist()


def test_pseudonyms_keep_format_and_links(spark):
    text = ("Call +1 (203) 555-9937 or ann.lee@mail.example.com, card 4111 1111 1111 1111, from 10.20.30.40 on 2021-02-28. "
            "Not a card 4111111111111112, not an address 999.1.1.1, not a date 2021-02-31.")
    frame = documents(spark, [text, "again 4111 1111 1111 1111", "clean text", None, ""])
    rows = [r.text for r in pseudonyms.replace_personal_data(frame, "key").orderBy("doc_id").collect()]
    shape = r"Call \+1 \((\d{3})\) (\d{3}-\d{4}) or (\S+@example\.com), card (\d{4} \d{4} \d{4} \d{4}), from ([\d.]+) on (\S+)\. "
    found = re.match(shape, rows[0])
    assert found and not any(part in text for part in found.groups()[1:])
    datetime.strptime(found[6], "%Y-%m-%d")
    digits = [int(d) for d in found[4].replace(" ", "")]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert rows[0].endswith(text[text.index("Not a card"):])
    assert rows[1:] == ["again " + found[4], "clean text", None, ""]


def test_social_security_numbers_stay_issuable(spark):
    # Made-up numbers.
    numbers = [f"{area:03d}-{group:02d}-{serial:04d}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in (1, 5005, 9999)]
    never = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000"]
    rows = [r.text for r in pseudonyms.replace_personal_data(documents(spark, numbers + never), "key").orderBy("doc_id").collect()]
    assert rows[len(numbers):] == never
    changed = rows[:len(numbers)]
    assert len(set(changed)) == len(numbers) and not set(changed) & set(numbers)
    for area, group, serial in (map(int, text.split("-")) for text in changed):
        assert 1 <= area <= 899 and area != 666 and 1 <= group <= 99 and 1 <= serial <= 9999


def test_versions_and_quantities_are_no_personal_data(spark):
    texts = ["release 1.2.3.4", "Version 10.0.0.1 and v1.2.3.4", "+12345678 units"]
    assert [r.text for r in pseudonyms.replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()] == texts


def test_credentials_are_found_in_any_letter_case(spark):
    # Made-up credentials.
    values = ["9233A8EC" * 4, "deadbeef" * 4, "FEEDFACE" * 5, "Open-Sesame"]
    texts = [f'TOKEN = "{values[0]}"', f"token={values[1]}", f"Api_Key: {values[2]}", f"PASSWORD={values[3]}"]
    rows = [r.text for r in pseudonyms.replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for row, text, value in zip(rows, texts, values, strict=True):
        before, after = text.split(value)
        assert value not in row and re.fullmatch(f"{re.escape(before)}[0-9a-f]{{{len(value)}}}{after}", row)


def test_dates_are_permuted_without_collisions(spark):
    days = spark.range(0, 71589, 7).selectExpr("cast(date_add(date'1904-01-01', cast(id as int)) as string) day")
    changed = days.select(pseudonyms.pseudonym("key", days["day"]).alias("day"))
    assert changed.distinct().count() == days.count()


def test_dates_and_phone_numbers_of_other_formats(spark):
    # Made-up dates and phone numbers.
    shapes = {"14.03.1987": r"\d\d\.\d\d\.\d{4}", "03/14/1987": r"\d\d/\d\d/\d{4}", "1901-05-06": r"\d{4}-\d\d-\d\d",
              "3/4/1987": r"\d\d?/\d\d?/\d{4}", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "+4930901820": r"\+49\d{8}"}
    texts = [f"on {value}, yes" for value in shapes]
    rows = [r.text for r in pseudonyms.replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for row, text, shape in zip(rows, texts, shapes.values(), strict=True):
        assert row != text and re.fullmatch(f"on {shape}, yes", row)
    days = spark.range(0, 73049, 29).selectExpr("date_format(date_add(date'1900-01-01', cast(id as int)), 'dd/MM/yyyy') day")
    changed = days.select("day", pseudonyms.pseudonym("key", days["day"]).alias("new")).collect()
    assert len({r.new for r in changed}) == len(changed)
    assert all((int(r.day[:2]) > 12) == (int(r.new[:2]) > 12) for r in changed)


def test_captures_meet_the_entries_of_their_time(spark):
    at = lambda day: datetime(2024, 1, day)
    entries = spark.createDataFrame(
        [("ads", "Ads.example", True, at(5)), ("ads", "ads.example", False, at(10)), ("ads", "ads.example", True, at(20)),
         ("feeds", "news.example/feed/", True, at(1)), (None, "x", True, at(1))],
        "list string, pattern string, listed boolean, since timestamp")
    cases = [("http://a.ADS.example/x", 4, []), ("http://a.ads.example/x", 5, ["ads"]), ("//ads.example", 10, []),
             ("https://u@ads.example:80?q", 25, ["ads"]), ("http://badads.example/", 6, []),
             ("http://news.example/feed/1", 2, ["feeds"]), ("http://news.example/feeder", 2, []), ("no address", 2, []), (None, 2, [])]
    frame = spark.createDataFrame([(url, at(day), k) for k, (url, day, _) in enumerate(cases * 2)],
                                  "url string, fetched_at timestamp, page int")
    rows = url_lists.filter_captures(frame, entries).collect()
    assert {r.page: r.lists for r in rows} == {k: lists for k, (_, _, lists) in enumerate(cases * 2)}


def test_shards_are_gapless_and_balanced(spark):
    texts = made_up_texts(3000)
    rows = shards.shard_documents(documents(spark, texts + ODD_TEXTS), shards=4).collect()
    for shard in range(4):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    sizes = [sum(r.size for r in rows if r.shard == shard) for shard in range(4)]
    assert max(sizes) < 1.01 * min(sizes)


def test_rebalancing_moves_few_slots():
    sizes = {slot: 50 + slot % 7 for slot in range(1000)}
    placed = shards.assign_slots(sizes, 4)
    grown = shards.rebalance(placed, sizes, 5)
    assert 190 <= sum(grown[s] != placed[s] for s in sizes) <= 230  # a fifth has to move
    filled = Counter()
    for slot, shard in grown.items():
        filled[shard] += sizes[slot]
    assert max(filled.values()) - min(filled.values()) <= 60


def test_a_stored_map_is_edited_for_another_shard(spark, tmp_path):
    records = spark.range(5000).select(shards.virtual_slot(F.col("id"), 64).alias("virtual_slot"), F.lit(10).cast("long").alias("size"))
    sizes, folder = shards.slot_bytes(records, 64), str(tmp_path / "map")
    first = shards.store_map(spark, folder, 1, shards.assign_slots(sizes, 4), sizes)
    second = shards.edit_map(spark, folder, records, 5)
    assert {r.version for r in second.collect()} == {2} and {r.shard for r in second.collect()} == set(range(5))
    before, after = ({r.slot: r.shard for r in found.collect()} for found in (shards.read_map(spark, folder, 1), second))
    assert first.count() == 64 and 0 < sum(before[s] != after[s] for s in before) < 20


def test_empty_table(spark):
    empty, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    assert similar.similar_documents(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert quality.quality_report(empty, quality.train_classifier(empty, labels)).count() == 0
    assert shards.shard_documents(empty).count() == 0
    path = os.path.join(tokens.tokenizer_folder(), "byte_bpe_50k.json")
    assert token_files.token_ids(empty, path, 2).count() == 0
    assert pseudonyms.replace_personal_data(empty, "key").count() == 0
    assert katz.score_documents(empty, katz.train(empty)).count() == 0
