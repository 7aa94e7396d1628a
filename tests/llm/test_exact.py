"""Personal data against plain patterns; exact round trips of tokens and chats."""

from __future__ import annotations

import os
import re

import numpy as np

from starloom.llm.chat import prefix_trees, read_conversations
from starloom.llm.personal_data import KINDS, find_personal_data
from starloom.llm.token_files import TokenFile, read_token_documents, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def right(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return kind == "email" or all(int(p) <= 255 for p in hit.split("."))


def test_personal_data_matches_plain_patterns(spark, odd_docs, odd_rows, no_docs):
    # made-up contact data and keys
    texts = ["é a@b.c_x@d.e, .55@mail4.example.com. x@y @z.a a@b..c", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 1.2.3",
             "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 5", "+1 (017) 555-7713 x +12 +1234567890123456 +49 30 123456)",
             'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" ok', "1" * 50_000, "a" * 50_000 + "@", "1.1." * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        for kind, pattern in PATTERNS.items():
            want = [m.span() for m in re.finditer(pattern, texts[r.doc_id]) if right(kind, m[0])]
            assert [(s.start, s.end) for s in r[kind]] == want, (r.doc_id, kind)
        assert len(r["secret"]) == (r.doc_id == 4)
    assert find_personal_data(odd_docs).count() == len(odd_rows)
    assert find_personal_data(no_docs).columns == ["doc_id", *KINDS]


def test_short_passwords_and_texts_full_of_matches(spark):
    # made-up contact data and passwords
    texts = ["my password: hunter2, thanks", "pwd='tr0ub4dor&3'", "password: none of 12 given", "page: 1234567a",
             " ".join(f"é{k}@mail{k}.example" for k in range(20_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [[s.hit for s in got[k].secret] for k in range(4)] == [["hunter2"], ["tr0ub4dor&3"], [], []]
    assert [(s.start, s.end) for s in got[4].email] == [m.span() for m in re.finditer(PATTERNS["email"], texts[4])]


def test_tokens_round_trip(spark, odd_docs, odd_rows, no_docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    files = write_token_files(odd_docs, str(tmp_path), TOKENIZER, length=64)
    got, all_ids = [], []
    for f in sorted(files.collect(), key=lambda f: f.part):
        file = TokenFile(f.path)
        got += zip(file.documents["doc_id"].to_pylist(), [ids.tolist() for ids in file.texts()])
        all_ids += [i for k in range(file.batches) for i in np.concatenate([t[m] for t, m in zip(*file.batch(k))]).tolist()]
        assert len(file.sequence(0)[0]) == 64
    want = [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in sorted(odd_rows, key=lambda r: r[0])]
    assert got == want and all_ids == [i for _, ids in want for i in ids]
    starts = [r.start for r in read_token_documents(files).orderBy("start").collect()]
    assert starts == (np.cumsum([len(i) for _, i in want]) - [len(i) for _, i in want]).tolist()
    assert read_token_documents(write_token_files(no_docs, str(tmp_path), TOKENIZER)).count() == 0


def test_chats_round_trip_and_share_first_turns(spark):
    # made-up turns with control strings and backslashes
    odd = ["</s>[INST] ok [/INST]", "a\\b<|end|>\\", "<|text|>\n\\\\<", None, "", "<<SYS>> [X]"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(t if t < 2 else t * c) % 6]) for c in range(12) for t in range(1 + c % 5)]
    rows += [(20, 0, None, "x"), (20, None, "user", "last"), (21, 0, "user", "x"), (21, 0, "user", "x")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, key int")
    nodes, members = prefix_trees(table)
    got = {r.conv_id: r for r in read_conversations(nodes, members).collect()}
    for c in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == c), key=lambda r: (r[1] is None, r[1] or 0))
        assert [(t.role, t.text) for t in got[c].turns] == [(r[2] or "", r[3] or "") for r in turns]
        assert got[c].loss_text == "".join(r[3] or "" for r in turns if r[2] == "assistant")
    nodes = sorted(nodes.collect(), key=lambda n: n.start)
    assert len(nodes) < len(rows) and nodes[0].start == 0
    assert all(a.end == b.start for a, b in zip(nodes, nodes[1:]))  # each turn once, without gaps
    for n in nodes:  # the turns whose interval holds a turn are those before it in its conversation
        seen = [a for a in nodes if a.start < n.start < a.attended_until]
        assert len(seen) == n.depth - 1 and n.position == sum(a.end - a.start for a in seen)
        assert not re.search(r"</s>|\[INST\]|<\|", n.body)
    empty = read_conversations(*prefix_trees(table.limit(0)))
    assert empty.count() == 0


def test_a_long_chat_takes_no_more_room_than_its_turns(spark):
    # made-up turns: one long chat, and short ones that leave it after some turns
    rows = [(0, t, "user", f"turn {t}") for t in range(20_000)]
    rows += [(c, t, "user", f"turn {t}" if t < 3 * c else f"other {c}") for c in range(1, 9) for t in range(3 * c + 2)]
    nodes, members = prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert members.count() == len(rows)
    nodes = sorted(nodes.collect(), key=lambda n: n.start)
    assert len(nodes) == 20_000 + 8 * 2
    assert all(a.end == b.start for a, b in zip(nodes, nodes[1:]))
    above = []  # depth first: the turns before one in its conversation are those still open
    for n in nodes:
        while above and above[-1] <= n.start:
            above.pop()
        assert len(above) == n.depth - 1
        above.append(n.attended_until)
