"""Secret spans, assignments through other names, and redaction. All credentials are made up for these tests."""

import re
import time

from voltarc.llm.secrets import find_spans, redact, redact_secrets, scan_secrets

VALUE = "q7Zr91LmX0pWv3"


def found(text):
    return [(k, text[s:e]) for s, k, e, _ in find_spans(text)]


def test_patterns():
    assert found(f'Token = "{VALUE}" é') == [(0, f'Token = "{VALUE}')]
    assert found("password: short, api-key=1234") == []
    assert found("AKIA" + "A" * 12 + " AKIA12") == [(1, "AKIA" + "A" * 12)]
    run = "0a" * 16
    assert found(f"x{run} {run[:-1]}") == [(2, run)]
    text = "abc 0123456789abcdef" + run + "g"
    assert [(m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 32] == [(s, e) for s, _, e, _ in find_spans(text)]


def test_literals_reach_sensitive_names():
    assert found(f"a = '{VALUE}'\nb = a\ndb_pwd = b") == [(3, VALUE)]
    assert found(f"a = '{VALUE}'\ncolour = a") == []
    assert found("aws_access_key: colour") == []


def test_a_type_between_name_and_value_is_skipped():
    for kind in ("str", "string", "String?", "&str", "&'static str", "Option<String>", "dict[str, str]", "str | None", "std::string"):
        assert (3, VALUE) in found(f'db_password: {kind} = "{VALUE}"'), kind
    assert found(f'first: str = "{VALUE}"\ndb_pwd: str = first') == [(3, VALUE)]
    assert found("db_pwd: str = read_from_store(path)") == []
    assert found(f"db_pwd: {VALUE}= and more") == [(3, VALUE + "=")]
    assert found(f"db_pwd:str='{VALUE}'") == [(3, VALUE)]


def test_quoted_keys_in_brackets():
    assert found(f'config["db_password"] = "{VALUE}"') == [(3, VALUE)]
    assert found(f"$config['db']['db_pwd']='{VALUE}';") == [(3, VALUE)]
    assert found(f'if config["db_pwd"] == "{VALUE}"') == []


def test_phrases_with_blanks():
    phrase = "correct horse battery staple"
    assert found(f'key_passphrase = "{phrase}"') == [(3, phrase)]
    assert redact(f"passphrase: '{phrase}'") == "passphrase: '[removed]'"
    assert found(f'title = "{phrase}"\npassphrase_hint = "{phrase}"\npassphrase = "Enter your passphrase"') == []


def test_redaction_keeps_the_rest():
    assert redact(f'é secret="{VALUE}" end') == 'é secret="[removed]" end'
    assert redact("token=" + "0a" * 20 + ", 1") == "token=[removed], 1"
    assert redact("") == ""


def test_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, f"token={VALUE}", "x"), (3, f"token={VALUE}", "x")], "doc_id long, text string, found string")
    assert sorted((x.doc_id, len(x.found)) for x in scan_secrets(docs).collect()) == [(1, 0), (2, 0), (3, 1), (3, 1)]
    assert [x.text for x in redact_secrets(docs).orderBy("doc_id").collect()] == [None, "", "token=[removed]", "token=[removed]"]
    assert redact_secrets(docs.limit(0)).columns == docs.columns


def test_literals_in_very_long_texts():
    # Made-up settings: a pattern covers every other value, the phrases are found as literals only.
    pairs = 50_000
    text = "".join(f'token = "q7Zr91Lm{k:06}"\ndb_pwd = "q7 Zr91 Lm{k:06}"\n' for k in range(pairs))
    began = time.monotonic()
    spans = find_spans(text)
    assert time.monotonic() - began < 30
    assert [kind for _, kind, _, _ in spans] == [0, 3] * pairs
    covering = [x for x in spans if x[1] < 3][:300]
    assert not any(s <= x[0] and x[2] <= e for x in spans[:600] if x[1] == 3 for s, _, e, _ in covering)
