-- uses: latest_verdicts
SELECT forecast_id, reply_id, review_status, reviewed_quantity FROM latest_verdicts
