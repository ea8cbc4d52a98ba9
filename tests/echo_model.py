"""A stand-in for a language model: it answers with its own prompt."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PromptEchoModel:
    """Removes left padding from the prompt and ends with EOS."""

    def __init__(self, eos_id):
        self.eos_id = eos_id

    def generate(self, input_ids, attention_mask, settings, seeds):
        outs = []
        for ids, mask, s in zip(input_ids, attention_mask, settings):
            new = [int(x) for x, m in zip(ids, mask) if m] + [self.eos_id]
            outs.append([int(x) for x in ids] + new[: int(s["max_new_tokens"])])
        return outs
