"""The word encoder: ids equal the tokenizer's, and what a worker remembers."""

from tokenizers import Tokenizer

from refrain.llm.word_tokens import WordEncoder, default_tokenizer


def test_a_word_is_remembered_once():
    encoder, whole = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    texts = ["river stone", "River, stone. glass! Glass glass", "", "café Café,  x\n\nriver"]
    for _ in range(2):
        got = [memoryview(ids).cast("I").tolist() for ids in encoder.encode([*texts, None])]
        assert got == [whole.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]
    plain = {"river", "stone"}
    assert plain <= encoder._words.keys() and not plain & encoder._letters.keys()
