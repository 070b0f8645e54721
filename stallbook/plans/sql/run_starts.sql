SELECT lower({strip(store_name)}) AS tenant, run_id, {utc(started_at)} AS started FROM extract_runs
