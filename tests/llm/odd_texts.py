"""Texts at the edges of what operators get: empty, broken, very long, with characters that count as space."""

ODD = [None, "", " ", "\n", "a", "The", "x \n y", "a   b", "a\n\n\nb ", "\x1c\x00é ́", "Ünï 👩‍👩‍👧 12345", "<|endoftext|> x  <|endoftext|>", "ab" * 5000, "word " * 20000]
