"""Operations that prepare a text corpus for training language models, each run by Spark over whole tables."""
