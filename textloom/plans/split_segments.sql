SELECT doc_id, seg_no, segment, terminated FROM (@include(current_corpus_segments))
