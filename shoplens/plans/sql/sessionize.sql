SELECT event_id, visitor_id, event_time, event_type, session_no FROM sessions
