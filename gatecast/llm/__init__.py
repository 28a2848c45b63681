"""Operators that prepare text for training language models. Nothing else in Gatecast depends on them."""
