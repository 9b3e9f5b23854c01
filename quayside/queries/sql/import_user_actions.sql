SELECT user_id, order_id, action, action_time FROM {{archive_action_lines}} WHERE reason IS NULL
