WITH
    stored AS MATERIALIZED @stored_indicators,
    signals AS MATERIALIZED (
        SELECT
            own.symbol, own.kline_level, own.start_time,
            own.closed IS TRUE AND own.close > 0 AND own.side = 'up' AS holds,
            if(later.close > 0 AND own.close > 0, later.close::DOUBLE / own.close::DOUBLE - 1, 0) AS earning
        FROM stored AS own
        LEFT JOIN stored AS later ON later.symbol = own.symbol AND later.kline_level = own.kline_level
            AND later.start_time = own.start_time::HUGEINT + own.step
        WHERE own.is_signal
    ),
    moments AS (
        SELECT
            kline_level, start_time, count_if(holds) AS held, coalesce(avg(earning) FILTER (holds), 0) AS period_return,
            lead(start_time) OVER (PARTITION BY kline_level ORDER BY start_time) AS next_time
        FROM signals
        GROUP BY kline_level, start_time
    ),
    trades AS (
        SELECT kline_level, move.start_time, abs(sum(move.weight)) AS traded
        FROM signals
        JOIN moments USING (kline_level, start_time),
        (VALUES (moments.start_time, 1 / held), (next_time, -1 / held)) AS move (start_time, weight)
        WHERE holds
        GROUP BY kline_level, move.start_time, symbol
    ),
    compounded AS (
        SELECT
            kline_level, start_time, held, period_return, coalesce(turnover, 0) AS turnover,
            product(1 + period_return) OVER (PARTITION BY kline_level ORDER BY start_time) AS equity
        FROM moments
        LEFT JOIN (SELECT kline_level, start_time, sum(traded) AS turnover FROM trades GROUP BY ALL)
        USING (kline_level, start_time)
    )
SELECT *, 1 - equity / greatest(max(equity) OVER (PARTITION BY kline_level ORDER BY start_time), 1) AS drawdown
FROM compounded
