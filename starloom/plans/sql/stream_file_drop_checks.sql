{{verify_file_drops}}
