"""File sources and sinks: line text, key<TAB>value text, SequenceFiles."""
