"""The text-preparation operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from termsim.llm import byte_bpe, decontamination, licences, page_text, private_data, quality, repeated_passages
from termsim.llm import simhash, tables, token_counts, weighted_fingerprints

WORDS = [a + b for a in "ka lo mi nu re sa to vi".split() for b in "ban del fir gon hul jam".split()]
ODD_TEXTS = [None, "", " ", "\n\n\t", "one", "Été à Zürich, 日本語 😀", "a" * 500, "don't we'll  go\r\n", "x" * 70 + " 12345", "é" * 90]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if draw.random() < 0.1 else "") for _ in range(words))


def test_encoding_matches_tiktoken_and_decodes_to_the_text(spark):
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding(
        "reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    texts = [*ODD_TEXTS, prose(1, 300), prose(1, 300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    encoded = byte_bpe.encode(docs, vocabulary)
    for row in encoded.withColumn("decoded", byte_bpe.decode(encoded.token_ids, vocabulary)).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        assert row.words == "x"
    assert byte_bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_encoding_keeps_the_merge_ranks_out_of_the_plan(spark):
    """As constants of the plan they would take hundreds of megabytes of the driver's memory."""
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    plan = byte_bpe.encode(docs, vocabulary)._jdf.queryExecution().logical().toString()
    assert len(plan) < 10_000


def test_words_merged_side_by_side_equal_single_words():
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("reference", pat_str=".+", mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(4)
    words = ["".join(draw.choices("aaeinrst é日", k=draw.randint(1, 20))).encode() for _ in range(9000)]
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    ids, counts = byte_bpe.merge_words(symbols, np.array([len(w) for w in words]), vocabulary.merge_table())
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [reference._encode_single_piece(w) for w in words]


def test_chunked_counts_equal_whole_counts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counter = token_counts.ChunkedCounter(tokenizer, chunk=100, overlap=16)
    texts = [t for t in ODD_TEXTS if t] + [prose(i, 400) for i in range(10)]
    texts += ["w" * 900 + " end", "  \n" * 200, "ab <|endoftext|>" * 40, "it's 'll " * 60 + "q" * 300 + " z" * 90]
    assert counter.counts(texts) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]


def test_close_fingerprints_share_a_golay_key():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 2**63, 3000, dtype=np.uint64)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << draw.integers(0, 64, len(one), dtype=np.uint64)
    pairs = zip(simhash.golay_keys(one).tolist(), simhash.golay_keys(other).tolist(), strict=True)
    assert all(set(a) & set(b) for a, b in pairs)


@pytest.mark.parametrize("cell_size", [20_000, 5])
def test_fingerprint_components_match_brute_force(spark, cell_size):
    draw = random.Random(2)
    values = [draw.getrandbits(63) for _ in range(20)]
    for _ in range(150):  # chains of near copies
        values.append(draw.choice(values) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)))
    values = sorted(set(values))
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 3, cell_size)
    from termsim.operators.graph import component_labels

    found = {r.node: r.component for r in component_labels(links, "a", "b").collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_near_duplicates_with_odd_rows(spark):
    text = prose(3, 200)
    rows = [(5, text), (3, text), (3, text), (9, text.upper()), (7, prose(4, 200)), (1, None), (2, ""), (None, "abc")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [
        (0, 0), (1, 1), (2, 1), (3, 3), (3, 3), (5, 3), (7, 7), (9, 3)
    ]


def test_likeness_estimates_generalised_jaccard():
    sampler = weighted_fingerprints.Sampler(256)
    for i in range(5):
        a = prose(i, 300)
        b = a[:1200] + prose(i + 50, 100)
        x, y = ({w: t.split().count(w) for w in t.split()} for t in (a, b))
        exact = sum(min(x.get(w, 0), y.get(w, 0)) for w in x | y) / sum(max(x.get(w, 0), y.get(w, 0)) for w in x | y)
        same = np.frombuffer(sampler.fingerprint(a), "<u2") == np.frombuffer(sampler.fingerprint(b), "<u2")
        assert abs(same.mean() - exact) < 0.13
    assert sampler.fingerprint("") == sampler.fingerprint(" \n")


def test_following_rows_wrap_around(spark):
    ids = [4, 9, 1, 7, 30, 12, 5]
    rows = tables.with_following(spark.createDataFrame([(i, str(i)) for i in ids], "id int, t string"), "id", "t", {"n": "t"})
    order = sorted(ids, reverse=True)
    assert {r.id: int(r.n) for r in rows.collect()} == dict(zip(order, order[1:] + order[:1], strict=True))


def test_page_text_follows_the_path_its_host_agrees_on(spark):
    # Made-up pages of one template.
    page = (
        "<html><head><title>T</title><script>a='<p>'</script></head><body><div class='menu'><a href='/'>Home</a></div>"
        "<div class='post p{0}'><h1>Head {0}</h1><p>First &amp; long  text<br>goes {1}<p>Second <b>one</b>.</div>"
        "<form><p>Sign up</p></form><div id=comments><p>{2}</p></div><footer>Foot</footer></body></html>"
    )
    rows = [(i, "http://h.example/a", page.format(i, "here", "nice " * 80), "x") for i in range(5)]
    rows += [(5, None, "<p>Only text &lt;3", "x"), (6, "::bad", None, "x"), (7, "http://h.example/b", "", "x")]
    rows += [(8, "http://h.example/c", "<article><p>Cut off</arti", "x")]
    found = {r.id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "id int, url string, html string, host string")
    ).collect()}
    assert found[3] == "Head 3\nFirst & long text goes here\nSecond one."
    assert (found[5], found[6], found[7], found[8]) == ("Only text <3", "", "", "Cut off")


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_titles_and_leads_beside_the_body_stay(outer):
    # A made-up page whose article has a container of its own for the body.
    body = prose(40, 200)
    page = (
        f"<body><div><ul><li><a href='/'>Home</a></ul></div><{outer} class=story><h1>Title</h1><p>Lead</p>"
        f"<div class=body><p>{body}</p></div></{outer}></body>"
    )
    assert page_text.main_text(page, [page_text.best_container(page)]) == f"Title\nLead\n{body}"


@pytest.mark.parametrize(("wrapper", "inner"), [
    ("has-sidebar", "div"), ("no-comments", "div"), ("with-nav", "article"), ("layout sidebar-right", "div"), ("widget", "article")
])
def test_wrappers_named_after_what_the_page_has_are_kept(wrapper, inner):
    # A made-up page inside one wrapper.
    page = (
        f"<body><div class='{wrapper}'><nav><p>Menu</p></nav><{inner}><h1>Title</h1><p>{prose(41, 90)}</p></{inner}>"
        "<div class='main-menu'><p>More</p></div><div id=comments><article><p>Nice</p></article></div></div></body>"
    )
    assert page_text.main_text(page, [page_text.best_container(page)]) == f"Title\n{prose(41, 90)}"


def test_licences_stand_where_the_phrases_stand(spark):
    texts = ["Under the MIT License, or the GNU General Public License.", "mit. License CC-BY", "license mit", None, "Apache"]
    found = licences.scan_licences(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n_id int, text string"))
    got = {r.n_id: (r.n_words, [(m.label, m.start) for m in r.licences]) for r in found.collect()}
    assert got == {0: (10, [("gpl", 6), ("mit", 2)]), 1: (4, [("cc-by", 2), ("mit", 0)]), 2: (2, []), 3: (0, []), 4: (1, [])}


def phrase_places(text: str, template: licences.Template) -> list[int]:
    words, key = re.findall(licences.WORD, (text or "").lower()), template.key_words
    return [i for i in range(len(words)) if words[i : i + len(key)] == key]


def test_every_verified_licence_phrase_is_kept(spark):
    every = licences.NAMES + licences.NOTICES
    draw = random.Random(8)
    pool = sorted({w for t in every for w in t.key_words})
    texts = ["under a CC BY-NC license", "cc by cc by-sa", "MIT license " * 300, *ODD_TEXTS]
    texts += [" ".join(draw.choice([draw.choice(every).text, draw.choice(pool), prose(i, 5)]) for _ in range(12)) for i in range(30)]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    for row in found:
        wanted = sorted((t.label, i) for t in every for i in phrase_places(texts[row.id], t))
        assert sorted((m.label, m.start) for m in row.licences) == wanted
        assert all(0 < m.score <= 1 for m in row.licences)
    assert {"cc-by", "cc-by-nc"} == {m.label for r in found if r.id == 0 for m in r.licences}
    whole = licences.scan_licences(spark.createDataFrame([(t.text,) for t in every], "text string")).collect()
    assert all(max(m.score for m in row.licences) == 1 for row in whole)


def test_new_columns_replace_those_of_the_same_name(spark):
    docs = spark.createDataFrame(
        [(1, "mail to ann@example.org, MIT license", 7, 8, 9, 10, 11)],  # made up
        "doc_id int, text string, Spans int, _id int, _words int, n_words int, _scan int",
    )
    row = private_data.find_private_data(docs).first()
    assert ([s.value for s in row.spans], row["_id"], row["_words"], row.n_words) == (["ann@example.org"], 8, 9, 10)
    row = licences.scan_licences(docs).first()
    assert (row.n_words, row["_scan"], [m.label for m in row.licences]) == (7, 11, ["mit"])
    pages = spark.createDataFrame(
        [(1, "http://a.example/x", "<article><p>Some words of a story.</p></article>", "old", 5)],
        "page_id int, url string, html string, text string, _host int",
    )
    row = page_text.extract_pages(pages).first()
    assert (row.text, row["_host"]) == ("Some words of a story.", 5)


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    import corpus_pipeline

    one, other = prose(1, 80), prose(2, 80)
    rows = [(1, one, "a"), (5, one, "b"), (5, other, "c"), (7, other, "d"), (7, other, "d"), (None, one, "e"), (None, prose(3, 80), "f")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _row string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["_row"] for r in kept.collect()) == ["a", "c", "f"]


def test_benchmark_items_are_found_and_clean_documents_are_not(spark):
    items = [(i, prose(100 + i, 40)) for i in range(6)] + [(6, None), (7, "")]
    words = items[2][1].split()
    near = " ".join(words[:-1] + ["changed"])
    docs = [(i, prose(i, 150)) for i in range(10)]
    docs += [(20, prose(20, 50) + "\n" + items[0][1].upper() + " " + prose(21, 50)), (21, near), (22, None), (23, "")]
    docs += [(24, prose(30, 80) + " " + " ".join(words[:15]))]  # less than half of an item
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(20, 0), (21, 2)]


def test_classifier_finds_held_out_bad_documents(spark):
    bad_words = ["vexgrum", "skornit", "blarguz"]  # stand for abusive words
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        text = prose(i, 60) + (" " + " ".join(random.Random(i).choices(bad_words, k=3)) if bad else "")
        rows.append((i, text, f"s{i % 3}", None, bad))
    docs = spark.createDataFrame([(*r[:4],) for r in rows], "doc_id int, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] < 240] + [(None, True)], "doc_id int, bad boolean")
    judged = {r.doc_id: r.keep for r in quality.judge_documents(docs, labels).collect()}
    held_out = [r for r in rows if r[0] >= 240]
    assert sum(judged[r[0]] != r[4] for r in held_out) >= 0.97 * len(held_out)
    assert quality.judge_documents(docs, labels.limit(0)).where("keep").count() == len(rows)


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers; the cards are public test numbers.
    texts = [
        "a.b@c.example_d@e.example, 1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111 4111111111111112", None, "",
        "+1 (555) 010-9999) +12 é 10.0.0.1", "7" * 3000 + "@" + "x" * 3000, "5500005555555559 +49 30 123456",
    ]
    found = private_data.find_private_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"))
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub(r"\D", "", value)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {
            "email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else False,
            "card": 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    for row in found.collect():
        text = texts[row.doc_id] or ""
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected
    cleaned = {r.doc_id: r.t for r in found.select("doc_id", private_data.sanitised(found.text, found.spans).alias("t")).collect()}
    assert cleaned[4] == "[PHONE]) +12 é [IP]"


def test_words_that_reveal_a_person_are_replaced(spark):
    # A made-up name that always stands beside the same made-up address.
    rows = [(i, f"{prose(i, 8)} Zorblatt mail zb@mail.example {prose(i + 40, 8)}") for i in range(5)]
    rows += [(i, prose(i, 12)) for i in range(100, 2000)] + [(9, "ask zorblatt now")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id = 9").first()
    assert [(s.kind, s.start, s.end) for s in found.spans] == [("term", 4, 12)]


def test_names_far_from_an_address_and_repeated_signatures_are_replaced(spark):
    # Made-up names and addresses: one name opens letters that end with the address, the other is in a fixed signature.
    rows = [(i, f"Zorblatt {prose(i, 60)} zb@mail.example") for i in range(4)]
    rows += [(i, f"{prose(i, 30)}\nregards from your friend Quixnar qx@mail.example") for i in range(10, 15)]
    rows += [(i, prose(i, 12) + " regards from your friend") for i in range(100, 2400)] + [(50, "ask zorblatt or quixnar now")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id = 50").first()
    assert sorted((s.kind, s.start, s.end) for s in found.spans) == [("term", 4, 12), ("term", 16, 23)]


def test_revealing_words_are_the_same_without_a_broadcast(spark):
    # Made-up names and addresses.
    rows = [(i, f"Zorblatt and {prose(i, 20)} zb@mail.example") for i in range(4)]
    rows += [(i, "and " + prose(i, 9)) for i in range(10, 1500)] + [(5, "ask zorblatt and others")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = [private_data.revealing_words(docs, "doc_id", "text", most) for most in (1000, 0)]
    found = [sorted((r.doc_id, r.word) for r in words.collect()) for words in found]
    assert found[0] == found[1] == [(i, "zorblatt") for i in (0, 1, 2, 3, 5)]


def test_items_are_found_in_very_repetitive_texts(spark):
    item = "again " * 30
    docs = [(1, "again " * 80_000), (2, prose(2, 50)), (3, prose(3, 50) + " " + item)]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(7, item)], "item_id int, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.first_word, r.similarity) for r in found.collect()) == [(1, 7, 0, 1.0), (3, 7, 50, 1.0)]


def test_repeated_passages_stay_once(spark):
    passage = "\n" + ". ".join(prose(500 + i, 12).replace(".", "") for i in range(5)) + ".\n"
    docs = [(i, prose(i, 30) + "." + passage + prose(i + 70, 30)) for i in range(4)] + [(9, prose(9, 90)), (10, None), (11, "")]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id int, text string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[0] == docs[0][1] and texts[9] == docs[4][1] and texts[10] == texts[11] == ""
    for i in (1, 2, 3):
        assert texts[i] == docs[i][1].replace(passage[1:], "")


def test_repeated_passages_without_full_stops_are_found_at_any_offset(spark):
    passage = prose(600, 60).replace(".", "")
    before = [prose(601 + i, n).replace(".", "") for i, n in enumerate((3, 10, 31))]
    docs = [(i, f"{b} first{i} {passage} then{i} end") for i, b in enumerate(before)]
    docs += [(5, "again " * 60), (6, f"Short start{chr(10)}{passage}")]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id int, text string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[0] == docs[0][1]
    for i in (1, 2):
        assert texts[i] == docs[i][1].replace(passage + " ", "")
    assert texts[5] == "again " * 25  # the first occurrence stays where later ones overlap it
    assert texts[6] == "Short start\n"


def test_short_last_sentences_of_a_repeated_passage_are_removed(spark):
    passage = "".join(prose(700 + i, n).replace(".", "") + ". " for i, n in enumerate((12, 14, 9, 3, 2)))
    docs = [(i, f"Opening {i}. {passage}Closing {i}. {prose(710 + i, 40)}") for i in range(3)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id int, text string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts == {i: t if i == 0 else t.replace(passage, "") for i, t in docs}


def test_shortest_runs_cover_what_all_runs_cover():
    for seed in range(30):
        draw = random.Random(seed)
        pool = [prose(800 + i, draw.randint(1, 30)).replace(".", "") + ". " for i in range(12)]
        shared = "".join(draw.choices(pool, k=8))
        first, other = (prose(i + 2 * seed, 9) + ". " + shared + prose(i + 2 * seed + 90, 30) for i in range(2))

        def every(text):
            parts = [p for p in repeated_passages.sentences(text) if p[2]]
            for i in range(len(parts)):
                for j in range(i + 2, len(parts) + 1):
                    words = [w for p in parts[i:j] for w in p[2]]
                    if len(words) >= 25:
                        yield parts[i][0], parts[j - 1][1], " ".join(words)

        def covered(runs):
            known = {run[2] for run in runs(first)}
            return {at for start, end, run in runs(other) if run in known for at in range(start, end)}

        assert covered(repeated_passages.runs) == covered(every)


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    tables_dir = os.path.join(data_dir, "sf0.001")
    found = corpus_pipeline.run(spark, tables_dir)
    assert found.count() > 0.5 * spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).count()
    assert found.where("not decodes").count() == 0
