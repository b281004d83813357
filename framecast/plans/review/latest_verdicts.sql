-- uses: reply_parsing
-- The parsed latest reply of each known forecast that has one.
SELECT p.*
FROM reply_parsing p JOIN review_replies USING (reply_id, forecast_id)
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY replied_at DESC, reply_id DESC) = 1
