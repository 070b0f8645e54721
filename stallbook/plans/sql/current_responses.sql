SELECT * FROM inspected_responses WHERE fetch_seq = current_seq
