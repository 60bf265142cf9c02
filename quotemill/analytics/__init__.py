"""Word, phrase and author analytics built on the basic counts."""
