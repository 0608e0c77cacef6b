"""Word-by-word encoding gives the ids of whole texts."""

import os
import random
from pathlib import Path

from tokenizers import Tokenizer

from dbvitals.llm import tokens

DEFINITION = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
ODD = ["", " ", "\x01", "a\x01b \x01 c", "́x é", "a b c", "<|endoftext|> x<|endoftext|>y",
       "\x1f\x1c q", "Ünï 12'S 's", "\x00", "가 ᄀ ᅡ", "\x85 z", "\U0001f600 a"]


def assert_same_ids(texts):
    whole, encoder = Tokenizer.from_str(DEFINITION), tokens.WordEncoder(DEFINITION)
    for text in texts:
        assert encoder.encode(text).tolist() == [*whole.encode(text, add_special_tokens=False).ids, tokens.END_ID], text


def test_odd_texts():
    # Made-up strings of characters that normalisation, splitting or special tokens treat in their own way.
    letters, chance = "ab \x01\n'sS1́ <|>é가ᅡ‍.İ", random.Random(1)
    assert_same_ids(ODD + ["".join(chance.choices(letters, k=chance.randint(1, 30))) for _ in range(2000)])


def test_letters_and_signs():
    # Made-up words: letters with and without accents, signs inside and after them, special tokens.
    letters, chance = "abzAZéÉßñÖÿÀ×÷µŁ'.,<>|!-#*`~9\u0331\u0301", random.Random(3)
    words = ["".join(chance.choices(letters, k=chance.randint(1, 9))) for _ in range(20000)]
    assert_same_ids([" ".join(words[i:i + 20]) for i in range(0, len(words), 20)]
                    + ["it's 'tis don't, rock'n'roll.' THE'S", "a<|endoftext|>. B<|endoftext|>,", "<|startoftext|>?!"])


def test_forms_of_a_word_are_encoded_once(monkeypatch):
    encoder, texts = tokens.WordEncoder(DEFINITION), []
    call = encoder._call
    monkeypatch.setattr(encoder, "_call", lambda tokenizer, text: texts.append(text) or call(tokenizer, text))
    for text in ("Élan elan. ELAN, Elan", "Elan. elan, eLan"):
        encoder.encode(text)
    assert " ".join(texts).lower().count("elan") == 1


def test_forgotten_words(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 5)
    monkeypatch.setattr(tokens, "CALL_WORDS", 3)
    chance = random.Random(2)
    assert_same_ids([" ".join(f"w{chance.randint(0, 30)}" for _ in range(12)) for _ in range(300)])


def test_null_text_has_only_the_end_id():
    assert tokens.WordEncoder(DEFINITION).encode(None).tolist() == [tokens.END_ID]
