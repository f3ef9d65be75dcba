timezone('UTC', $input)::DATE
