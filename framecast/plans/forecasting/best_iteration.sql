WITH leaders AS (
    SELECT run_id, round_no, min({'mae': mae, 'round_no': round_no}) OVER so_far AS leader
    FROM training_logs
    WHERE eval_set = 'test' AND isfinite(mae)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY round_no)
), runs AS (
    SELECT run_id, min(leader) AS best,
           min(round_no) FILTER (round_no::BIGINT - leader.round_no >= 50) AS stop_round,
           arg_min(leader, round_no) FILTER (round_no::BIGINT - leader.round_no >= 50) AS at_stop
    FROM leaders GROUP BY run_id
)
SELECT run_id, best.round_no AS best_round, best.mae AS best_mae, stop_round,
       coalesce(at_stop.round_no, best.round_no) AS kept_round, coalesce(at_stop.mae, best.mae) AS kept_mae
FROM runs
