"""Encode texts with a public tokenizer that drops white space, word by word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids an encoder keeps.
MOST_WORDS = 600_000
#: Closes each word when several are encoded at once. It is a token of its own in any text.
MARK = "\0"
#: Punctuation that follows a letter and ends its word. A bar may close a special token, and stays.
CLOSING = re.compile(rb"[!-/:-@\[-`{}~](?<=[a-z].)[!-/:-@\[-`{-~]*(?=[ \n]|$)")
#: Words that the tokenizer neither changes nor parts before it looks for its pairs: lower-case letters of Latin-1.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the word-level BPE in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@cache
def encoder(definition: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function that gives the ids of texts as little-endian unsigned 32-bit numbers; null counts as empty.

    Such a tokenizer encodes a text as its words one after the other, so each
    distinct word is encoded once. It must ignore case, and part letters from
    closing punctuation, which makes fewer words distinct. Words of plain
    letters go straight to its byte-level model. A Python worker keeps its
    encoder, and the words it knows, from task to task.
    """
    tokenizer = Tokenizer.from_str(definition)
    ids = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
    level, model = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), tokenizer.model
    spelling = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
    plain_ids = lambda word: np.array([t.id for t in model.tokenize(word.translate(spelling))], "<u4").tobytes()
    if list(ids("The \n\t end.!")) != [*ids("the"), *ids("end"), *ids(".!")] or len(ids(MARK)) != 1:
        raise ValueError("this encoder needs a tokenizer that drops white space and case")
    if any(plain_ids(word) != ids(word).tobytes() for word in ("morning", "größe")):
        raise ValueError("this encoder needs a tokenizer with a byte-level model")
    mark = ids(MARK)[0]
    known: dict[bytes, bytes] = {}

    def learn(words: list[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode()
            if PLAIN_WORD.fullmatch(text):
                known[word] = plain_ids(text)
            else:
                others.append(word)
        for at in range(0, len(others), 2000):
            part = others[at : at + 2000]
            found = ids("".join(f"{w.decode()} {MARK} " for w in part))
            data, start = found.tobytes(), 0
            for word, end in zip(part, np.flatnonzero(found == mark).tolist()):
                known[word] = data[4 * start : 4 * end]
                start = end + 1

    def encode(texts: list[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            words = CLOSING.sub(rb" \g<0>", (text or "").encode().lower()).split()
            new = set(words).difference(known)
            if len(known) + len(new) > MOST_WORDS:
                known.clear()
                new = set(words)
            unmarked = [w for w in new if b"\0" not in w]
            learn(unmarked)
            if len(unmarked) < len(new):
                known.update((w, ids(w.decode()).tobytes()) for w in new if b"\0" in w)
            out.append(b"".join(map(known.__getitem__, words)))
        return out

    return encode
