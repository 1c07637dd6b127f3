import random

import pytest

# Made-up words and odd texts for the tests of this folder.
VOCABULARY = ["ab", "Cd", "e", "fé", "g1", "hij", "K", "l,m", "no", "pq"]
ODD_TEXTS = [None, "", " ", "\n\t", "one", "…", "\x00", "a" * 70_000, "x y " * 20_000]


@pytest.fixture
def texts():
    """A function that makes ``n`` texts of up to ``length`` words, with copies, near copies and shared passages."""

    def make(n, length=60, seed=0):
        r = random.Random(seed)
        words = VOCABULARY + [f"w{i}" for i in range(400)]
        shared = [r.choice(words) for _ in range(length)]
        out = []
        for _ in range(n):
            kind = r.random()
            if out and kind < 0.15:
                out.append(r.choice(out))
            elif out and kind < 0.5:
                copy = r.choice(out).split(" ")
                for _ in range(r.randint(1, 2)):
                    copy[r.randrange(len(copy))] = r.choice(words)
                out.append(" ".join(copy))
            else:
                own = [r.choice(words) for _ in range(r.randint(1, length))]
                at = r.randrange(len(own))
                a = r.randrange(length)
                out.append(r.choice([" ", "\n"]).join(own[:at] + shared[a : a + r.randint(0, length)] * (r.random() < 0.4) + own[at:]))
        return out

    return make
