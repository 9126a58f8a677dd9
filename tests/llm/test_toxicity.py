"""The kernel machine on words made up for the test."""

import random

import numpy as np
import pyarrow as pa

from ballotlens.llm.toxicity import NO_WORD, ToxicityModel, train_machine
from ballotlens.llm.words import text_blocks


def test_inserted_letters_do_not_hide_an_insult():
    rng = random.Random(10)
    harmless = sorted({"".join(rng.choices(["ba", "ne", "ti", "lo", "ru", "ka"], k=rng.randrange(2, 5))) for _ in range(400)})
    model = ToxicityModel(*train_machine(["zorgwit", "zorgwits", "blumphead"], harmless))
    texts = pa.array(["you zorgwit", "a Zor-gwit here", "blum.phead", " ".join(harmless), "", None])
    scores = np.concatenate([model.worst_words(b) for b in text_blocks(texts)])
    assert (scores[:3] > scores[3] + 0.5).all() and scores[4] == scores[5] == NO_WORD
