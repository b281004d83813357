SELECT reply_id, forecast_id, replied_at, nullif(reply_text, '') AS reply_text,
       nullif(error_text, '') AS error_text
FROM review_replies
