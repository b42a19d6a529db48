SELECT file_path, line_no, userid, sessionid, ts, page, song, length FROM loaded_events
