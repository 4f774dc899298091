"""Fast token ids of many texts with the tokenizers library.

Both vocabularies used here split a text before they merge symbols, and never across the start of
a word. A text is therefore cut into such chunks, each distinct chunk is encoded once by the
library, and the ids are joined. A text that contains the string of an added token, such as an end
mark, is encoded whole. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer

#: White space as the tokenizers' patterns see it: Unicode's, without the four separators 1C to 1F.
_GAP = r"[^\S\x1c-\x1f]"
_SOLID = r"[\S\x1c-\x1f]"
#: A word with the blank before it; a gap but for its last blank before a word; any other gap.
KEEPS_BLANKS = re.compile(rf" ?{_SOLID}+|{_GAP}+(?!{_SOLID})|{_GAP}+")
DROPS_BLANKS = re.compile(rf"{_SOLID}+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Chunks that the library encodes at a time; it returns far more than their ids.
AT_ONCE = 4096


def _words(text: str) -> list[str]:
    """What ``DROPS_BLANKS`` finds; without the four separators, that is what Python splits at white space."""
    return DROPS_BLANKS.findall(text) if _SEPARATORS.search(text) else text.split()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Encodes texts to the bytes of little-endian ids of ``width`` bytes each."""

    def __init__(self, path: str, width: int = 2, most_chunks: int = 400_000, group_chunks: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.chunks = _words if "Lowercase" in json.dumps(spec["normalizer"]) else KEEPS_BLANKS.findall
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(added) or "(?!)", re.IGNORECASE).search
        self.kind, self.most_chunks, self.group_chunks, self.known = {2: "H", 4: "I"}[width], most_chunks, group_chunks, {}
        if self.tokenizer.get_vocab_size() > 1 << 8 * width:
            raise ValueError(f"ids of {path} need more than {width} bytes")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text is empty."""
        group, size = [], 0
        for text in texts:
            text = text or ""
            group.append([text] if self.has_added(text) else self.chunks(text))
            size += len(group[-1])
            if size > self.group_chunks:
                yield from self._joined(group)
                group, size = [], 0
        yield from self._joined(group)

    def _joined(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > self.most_chunks:
            self.known.clear()
        new = list(set().union(*group).difference(self.known))
        for at in range(0, len(new), AT_ONCE):
            chunks = new[at : at + AT_ONCE]
            for chunk, code in zip(chunks, self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False), strict=True):
                self.known[chunk] = array(self.kind, code.ids).tobytes()
        for chunks in group:
            yield b"".join(map(self.known.__getitem__, chunks))
