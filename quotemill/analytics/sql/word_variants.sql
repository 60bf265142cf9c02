SELECT rare.word, rare.n, usual.word AS usual_word, usual.n AS n_usual
FROM word_counts rare JOIN word_counts usual ON usual.n >= 20 * rare.n
WHERE levenshtein(rare.word, usual.word) = 1
QUALIFY row_number() OVER (PARTITION BY rare.word ORDER BY usual.n DESC, usual.word) = 1
