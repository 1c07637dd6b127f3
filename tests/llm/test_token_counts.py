import os
import random

from tokenizers import Tokenizer

from nutrilake.llm import token_counts as T
from tests.llm.conftest import ODD_TEXTS


def test_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    r = random.Random(2)
    letters = " \n\t\r\x0b\x1c\x85\xa0 'sdtlrevm.,!?aébÉ09²½ßñ中文😀՘\U00010940"
    odd = ["".join(r.choice(letters) for _ in range(r.randint(0, 20))) for _ in range(3000)]
    bodies = texts(50) + ODD_TEXTS + odd + ["a<|endoftext|> b", "<|endoftext|>"]
    documents = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    got = {x.doc_id: (x.n_bytes, x.n_tokens) for x in T.count_tokens(documents, definition).collect()}
    assert got == {i: (len((b or "").encode()), len(tokenizer.encode(b or "", add_special_tokens=False).ids)) for i, b in enumerate(bodies)}
