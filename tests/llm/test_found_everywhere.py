"""Secrets, account numbers and benchmark items are found however they are written."""

import re
import time

import numpy as np
import pytest

from forewind.llm import pii, secrets, similarity


def test_secret_of_many_pieces_is_found_whole():
    # Credentials made up for this test.
    pieces = [f"q{k}Zr7{k % 7}Lm" for k in range(40)]
    joined = " + ".join(f'"{p}"' for p in pieces)
    direct = secrets.lexed_spans(f"client_secret_value = {joined}")
    passed_on = secrets.lexed_spans(f"seed = {joined}\nclient_secret_value = seed")
    assert len(direct) == len(passed_on) == len(pieces)
    stepwise = 'seed = "q8Zr71Lm"\n' + "".join(f'seed = seed + "{p}"\n' for p in pieces) + "client_secret_value = seed"
    assert len(secrets.lexed_spans(stepwise)) == len(pieces) + 1


def test_names_added_to_themselves_stay_small():
    begin = time.time()
    # The value made up here doubles with each line.
    assert len(secrets.lexed_spans('token_x = "q8Zr71LmX0pT"\n' + "token_x = token_x + token_x\n" * 20_000)) == 1
    assert time.time() - begin < 20


# Example account numbers that public documentation uses.
IBANS = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00",
         "NO93 8601 1117 947", "GB29 NWBK 6016 1331 9268 19", "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]


@pytest.mark.parametrize("iban", IBANS)
@pytest.mark.parametrize("after", ["", " BANK", " IBAN", " A1", ", X", " 12 EUR"])
def test_account_numbers_are_replaced_whatever_follows(iban, after):
    names = pii.Pseudonyms(b"k")
    for written in (iban, iban.replace(" ", "")):
        text = f"pay {written}{after}"
        got = pii.pseudonymize_text(text, names)
        new = got[4:4 + len(written)]
        assert new != written and got[:4] == "pay " and got[4 + len(written):] == after
        assert pii._iban_rest(new.replace(" ", "")) == 1 and re.sub(r"\w", "x", new) == re.sub(r"\w", "x", written)


def test_long_runs_are_read_once():
    names = pii.Pseudonyms(b"k")
    begin = time.time()
    text = "-" * 1_000_000 + " a@b @ " + "x." * 300_000
    assert pii.pseudonymize_text(text, names) == text
    assert time.time() - begin < 10
    # Made-up addresses without anything between them.
    got = pii.pseudonymize_text("jo@mail.com-ann@post.org", names)
    assert "jo@" not in got and "ann@" not in got


def test_tiny_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for n in range(1, 17):
        for _ in range(300):
            pool = np.unique(rng.integers(0, 1 << 63, n + 6, dtype=np.uint64))
            rng.shuffle(pool)
            extra, lost = rng.integers(0, 6), rng.integers(0, n)
            a, b = np.sort(pool[:n]), np.sort(np.concatenate((pool[lost:n], pool[n:n + extra])))
            if 100 * (n - lost) >= 75 * (n + extra) and min(len(a), len(b)) < similarity.TINY:
                assert len(np.intersect1d(similarity._signatures(a), similarity._signatures(b)))
