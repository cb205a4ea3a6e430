-- The gain of `open` and `close` in units of its seventh decimal.
CASE WHEN greatest(open, close) = 0 THEN 0
    ELSE round_even((close::DOUBLE - open::DOUBLE) / greatest(open, close)::DOUBLE * 1e7, 0)::HUGEINT END
